-- The ledger of an undisturbed run over the product dumps.
SELECT LoadNo, SnapshotRows, count(*) FILTER (Rejected) AS RejectedRows,
       count(*) FILTER (NOT Rejected) AS AppendedRows,
       (sum(AppendedRows) OVER (ORDER BY LoadNo))::BIGINT AS MasterRows
FROM (SELECT LoadNo, count(*) AS SnapshotRows FROM product_snapshots GROUP BY LoadNo)
LEFT JOIN staged_products USING (LoadNo)
GROUP BY LoadNo, SnapshotRows

-- Orders ranked by their first dump, then by Id.
SELECT Id AS OrderId, min(LoadNo) AS FirstLoadNo,
       row_number() OVER (ORDER BY min(LoadNo), Id) - 1 AS OrderKey
FROM order_snapshots GROUP BY Id

-- A rebuild of the shipped orders from the last dump alone.
SELECT OrderId, CustomerId, ShipVia, key AS ShippedDateKey, Freight, count(*) AS Lines,
       coalesce(sum(Quantity), 0)::BIGINT AS Quantity, sum(Amount)::DOUBLE AS NetAmt
FROM (
    SELECT DISTINCT * EXCLUDE (LoadedAt) FROM order_snapshots QUALIFY LoadNo = max(LoadNo) OVER ()
) AS o
JOIN valid ON text = ShippedDate
JOIN unique_lines ON OrderId = o.Id
GROUP BY ALL

-- Lateness and days to ship per shipper and year.
SELECT Shipper AS ShipVia, OrderYear, Orders, len(Days) AS Shipped, Late, list_avg(Days) AS AvgDays,
       Days[(len(Days) + 1) // 2]::INT AS MedianDays,
       Days[(9 * len(Days) + 9) // 10]::INT AS P90Days
FROM (
    SELECT coalesce(ShipVia, -1) AS Shipper, year(Placed)::INT AS OrderYear, count(*) AS Orders,
           count(*) FILTER (Sent >= Placed AND Sent > Due) AS Late,
           coalesce(list_sort(list(Sent - Placed) FILTER (Sent >= Placed)), []) AS Days
    FROM unique_orders WHERE Placed IS NOT NULL GROUP BY ALL
)

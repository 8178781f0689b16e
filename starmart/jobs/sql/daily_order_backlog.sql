-- Every order held against every day.
WITH usable AS (
    SELECT coalesce(ShipVia, -1) AS ShipVia, Placed, Due, Sent
    FROM unique_orders WHERE Placed IS NOT NULL AND (ShippedDate IS NULL OR Sent >= Placed)
)
SELECT ShipVia, day AS Day,
       count(*) FILTER (u.Placed = day) AS Placed,
       count(*) FILTER (Sent = day) AS Shipped,
       count(*) FILTER (u.Placed <= day AND (Sent IS NULL OR Sent > day)) AS OpenOrders,
       count(*) FILTER (u.Placed <= day AND (Sent IS NULL OR Sent > day) AND Due < day) AS Overdue
FROM usable AS u, valid
WHERE day BETWEEN (SELECT min(Placed) FROM usable) AND (SELECT max(Placed) FROM usable)
GROUP BY ALL

-- The newest version of each order, counted by shipper and status.
SELECT ShipVia,
       CASE WHEN ShippedDate = 'Unknown Value' THEN 'undelivered'
            WHEN ShippedDate > RequiredDate THEN 'late' ELSE 'on_time' END AS Status,
       count(*) AS Orders
FROM (
    SELECT coalesce(ShipVia, -1) AS ShipVia,
           coalesce(nullif(coalesce(COLUMNS('Date$'), 'Unknown Value'), ''), 'Missing Value')
    FROM order_snapshots QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LoadNo DESC) = 1
)
GROUP BY ALL

-- Raw lines per order month and filled region.
SELECT date_trunc('month', Placed)::DATE AS OrderMonth,
       if(ShipRegion = '', 'Missing Value', coalesce(ShipRegion, 'Unknown Value')) AS ShipRegion,
       count(*) AS Lines, coalesce(sum(Quantity), 0)::BIGINT AS Quantity,
       sum(Amount)::DOUBLE AS NetAmt
FROM priced_lines AS l JOIN dated_orders AS o ON o.Id = l.OrderId
WHERE Placed IS NOT NULL GROUP BY ALL

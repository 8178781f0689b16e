-- All subtotals over year, region and shipper.
SELECT OrderYear, ShipRegion, ShipVia, count(DISTINCT OrderKey) AS Orders,
       count(DISTINCT CustomerKey) AS Customers, sum(Quantity)::BIGINT AS Quantity,
       sum(Total)::DOUBLE AS TotalAmt
FROM sold_lines
GROUP BY CUBE (OrderYear, ShipRegion, ShipVia)
HAVING count(*) > 0

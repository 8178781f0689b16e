-- The ten best sellers of each year and region.
SELECT OrderYear, ShipRegion,
       (row_number() OVER (PARTITION BY OrderYear, ShipRegion
                           ORDER BY sum(Total) DESC, ProductId))::INT AS Position,
       ProductId, ProductName, sum(Total)::DOUBLE AS TotalAmt, sum(Quantity)::BIGINT AS Quantity
FROM sold_lines
GROUP BY OrderYear, ShipRegion, ProductId, ProductName
QUALIFY Position <= 10

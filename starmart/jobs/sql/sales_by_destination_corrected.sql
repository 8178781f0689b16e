-- Sales per month and destination, every line counted once.
SELECT OrderYear, OrderMonthNum, ShipRegion,
       if(ShipCountry = 'UK', 'United Kingdom', ShipCountry) AS Country,
       sum(Total)::DOUBLE AS TotalAmt, sum(Quantity)::BIGINT AS Quantity
FROM sold_lines GROUP BY ALL

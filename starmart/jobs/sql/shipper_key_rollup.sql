-- Shipped units and sales per shipper key.
SELECT ShipperKey, sum(Quantity)::BIGINT AS Quantity, sum(Total)::DOUBLE AS TotalAmt
FROM shipped_lines GROUP BY ALL

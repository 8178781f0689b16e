-- Units and amounts per order and supplier.
SELECT OrderKey, SupplierKey, ShipperKey,
       sum(Quantity)::BIGINT AS Quantity, sum(Extended)::DOUBLE AS ExtendedAmt,
       sum(Total)::DOUBLE AS TotalAmt, sum(Discounted)::DOUBLE AS DiscountAmt
FROM purchased_lines GROUP BY ALL

-- Units, amounts and the freight taken once per shipped order.
SELECT OrderKey, OrderDateKey, RequiredDateKey, ShippedDateKey, CustomerKey, EmployeeKey,
       ShipperKey,
       sum(Quantity)::BIGINT AS Quantity, sum(Extended)::DOUBLE AS ExtendedAmt,
       sum(Total)::DOUBLE AS TotalAmt, sum(Discounted)::DOUBLE AS DiscountAmt,
       any_value(Freight)::DOUBLE AS Freight
FROM shipped_lines GROUP BY ALL

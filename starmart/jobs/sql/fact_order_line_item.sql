-- Units and amounts per order and product.
SELECT OrderKey, OrderDateKey, RequiredDateKey, CustomerKey, ProductKey, EmployeeKey,
       sum(Quantity)::BIGINT AS Quantity, sum(Extended)::DOUBLE AS ExtendedAmt,
       sum(Total)::DOUBLE AS TotalAmt, sum(Discounted)::DOUBLE AS DiscountAmt
FROM sold_lines GROUP BY ALL

-- Units and amounts per order.
SELECT OrderKey, OrderDateKey, RequiredDateKey, CustomerKey, EmployeeKey,
       sum(Quantity)::BIGINT AS Quantity, sum(Extended)::DOUBLE AS ExtendedAmt,
       sum(Total)::DOUBLE AS TotalAmt, sum(Discounted)::DOUBLE AS DiscountAmt
FROM ordered_lines GROUP BY ALL

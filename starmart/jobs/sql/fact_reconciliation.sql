-- Every source line with the first thing that its flattened row lacks.
SELECT CASE WHEN OrderDetailKey IS NULL THEN 'duplicate'
            WHEN OrderKey IS NULL THEN 'no_order'
            WHEN ProductKey IS NULL THEN 'no_product'
            WHEN CustomerKey IS NULL THEN 'no_customer'
            WHEN EmployeeKey IS NULL THEN 'no_employee'
            WHEN OrderDateKey IS NULL THEN 'bad_order_date'
            WHEN RequiredDateKey IS NULL THEN 'bad_required_date'
            ELSE 'loaded' END AS Outcome,
       count(*) AS Lines, sum(l.Quantity)::BIGINT AS Quantity,
       sum(l.UnitPrice::DECIMAL(20, 2) * l.Quantity * (1 - l.Discount))::DOUBLE AS TotalAmt
FROM (SELECT coalesce(COLUMNS(*), -1) FROM src_order_detail) AS l
LEFT JOIN flat_lines ON OrderDetailId = l.Id
GROUP BY ALL

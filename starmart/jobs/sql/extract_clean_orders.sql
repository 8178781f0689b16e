-- Every order, filled if it is unique and raw if it is not.
SELECT *, 'reject' AS Layer FROM src_order ANTI JOIN unique_orders USING (Id)
UNION ALL BY NAME
SELECT * EXCLUDE (OrderKey, OrderDateKey, RequiredDateKey, ShippedDateKey), 'clean' AS Layer
FROM clean_orders

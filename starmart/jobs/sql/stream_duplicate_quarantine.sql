-- Every line, filled if it is unique and raw if it is not.
SELECT *, 'reject' AS Layer FROM src_order_detail ANTI JOIN unique_lines USING (Id)
UNION ALL
SELECT * EXCLUDE (OrderDetailKey) REPLACE (Discount::DECIMAL(4, 2) AS Discount), 'clean'
FROM clean_lines

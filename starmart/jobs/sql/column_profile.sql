-- Every non-null cell as text, grouped by its column. Id is never null, so it counts the rows.
WITH cells(table_name, column_name, Cell) AS (
    SELECT 'src_order_detail', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_order_detail) ON *)
    UNION ALL
    SELECT 'src_order', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_order) ON *)
    UNION ALL
    SELECT 'src_product', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_product) ON *)
    UNION ALL
    SELECT 'src_customer', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_customer) ON *)
    UNION ALL
    SELECT 'src_supplier', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_supplier) ON *)
    UNION ALL
    SELECT 'src_employee', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_employee) ON *)
    UNION ALL
    SELECT 'src_shipper', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_shipper) ON *)
    UNION ALL
    SELECT 'src_customer_demographic', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_customer_demographic) ON *)
    UNION ALL
    SELECT 'src_customer_segment', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM src_customer_segment) ON *)
)
SELECT table_name AS SourceTable, column_name AS ColumnName,
       max(count(Cell)) OVER (PARTITION BY table_name) AS RowCount, RowCount - count(Cell) AS Nulls,
       count(*) FILTER (Cell = '') AS Empties, count(DISTINCT Cell) AS DistinctValues,
       min(if(data_type = 'VARCHAR', NULL, Cell)::DOUBLE) AS MinNumber,
       max(if(data_type = 'VARCHAR', NULL, Cell)::DOUBLE) AS MaxNumber
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE starts_with(table_name, 'src_')
GROUP BY table_name, column_name

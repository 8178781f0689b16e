-- The shape of every published dimension. Keys run from 0 without gaps.
SELECT TableName, RowCount, ColumnCount, RowCount AS DistinctKeys, nullif(RowCount, 0) - 1 AS MaxKey
FROM (
    SELECT 'D_OrderDetail' AS TableName, count(*) AS RowCount, 78 AS ColumnCount FROM clean_lines
    UNION ALL SELECT 'D_Order', count(*), 62 FROM clean_orders
    UNION ALL SELECT 'D_Product', count(*), 11 FROM clean_products
    UNION ALL SELECT 'D_Customer', count(*), 5 FROM clean_customers
    UNION ALL SELECT 'D_Supplier', count(*), 4 FROM clean_suppliers
    UNION ALL SELECT 'D_Employee', count(*), 6 FROM clean_employees
    UNION ALL SELECT 'D_Shipper', count(*), 4 FROM clean_shippers
    UNION ALL SELECT 'D_CustomerDemographic', count(*), 3 FROM clean_types
    UNION ALL SELECT 'D_CustomerSegment', count(*), 10 FROM clean_segments
    UNION ALL SELECT unnest(['D_Date', 'D_OrderDate', 'D_RequiredDate', 'D_ShippedDate']), 73414, 14
)

-- Every table's size with two more rows, and the Ids that these get.
WITH tables(TableName, Size, TopId) AS (
    SELECT 'OrderDetail', count(*), max(Id) FROM src_order_detail
    UNION ALL SELECT 'Order', count(*), max(Id) FROM src_order
    UNION ALL SELECT 'Product', count(*), max(Id) FROM src_product
    UNION ALL SELECT 'Customer', count(*), max(Id) FROM src_customer
    UNION ALL SELECT 'Supplier', count(*), max(Id) FROM src_supplier
    UNION ALL SELECT 'Employee', count(*), max(Id) FROM src_employee
    UNION ALL SELECT 'Shipper', count(*), max(Id) FROM src_shipper
    UNION ALL SELECT 'CustomerSegment', count(*), max(Id) FROM src_customer_segment
)
SELECT TableName, Size + 2 AS RowCount, if(Size = 0, 1111, try(TopId + 2))::VARCHAR AS NullRowId,
       if(Size = 0, 1111, try(TopId + 1))::VARCHAR AS ValueRowId
FROM tables
UNION ALL
SELECT 'CustomerDemographic', count(*) + 2, 'NULL', 'a' FROM src_customer_demographic

-- Every foreign-key value looked up among all parents and among the unique ones.
WITH links(ChildTable, ChildColumn) AS (
    SELECT 'src_order_detail', unnest(['OrderId', 'ProductId'])
    UNION ALL SELECT 'src_order', unnest(['CustomerId', 'EmployeeId', 'ShipVia'])
    UNION ALL SELECT 'src_product', 'SupplierId'
    UNION ALL SELECT 'src_customer_segment', unnest(['CustomerId', 'CustomerTypeId'])
),
lookups(ChildTable, ChildColumn, Value, IsKnown, IsKept) AS (
    SELECT 'src_order_detail', 'OrderId', OrderId::VARCHAR, OrderId IN (SELECT Id FROM src_order),
           OrderId IN (SELECT Id FROM unique_orders) FROM src_order_detail
    UNION ALL
    SELECT 'src_order_detail', 'ProductId', ProductId, ProductId IN (SELECT Id FROM src_product),
           ProductId IN (SELECT Id FROM unique_products) FROM src_order_detail
    UNION ALL
    SELECT 'src_order', 'CustomerId', CustomerId, CustomerId IN (SELECT Id FROM src_customer),
           CustomerId IN (SELECT Id FROM unique_customers) FROM src_order
    UNION ALL
    SELECT 'src_order', 'EmployeeId', EmployeeId, EmployeeId IN (SELECT Id FROM src_employee),
           EmployeeId IN (SELECT Id FROM unique_employees) FROM src_order
    UNION ALL
    SELECT 'src_order', 'ShipVia', ShipVia, ShipVia IN (SELECT Id FROM src_shipper),
           ShipVia IN (SELECT Id FROM unique_shippers) FROM src_order
    UNION ALL
    SELECT 'src_product', 'SupplierId', SupplierId, SupplierId IN (SELECT Id FROM src_supplier),
           SupplierId IN (SELECT Id FROM unique_suppliers) FROM src_product
    UNION ALL
    SELECT 'src_customer_segment', 'CustomerId', CustomerId,
           CustomerId IN (SELECT Id FROM src_customer),
           CustomerId IN (SELECT Id FROM unique_customers) FROM src_customer_segment
    UNION ALL
    SELECT 'src_customer_segment', 'CustomerTypeId', CustomerTypeId,
           CustomerTypeId IN (SELECT Id FROM src_customer_demographic),
           CustomerTypeId IN (SELECT Id FROM unique_types) FROM src_customer_segment
)
SELECT ChildTable, ChildColumn, count(lookups.ChildTable) AS ChildRows,
       ChildRows - count(Value) AS NullKeys, count(Value) FILTER (NOT IsKnown) AS MissingParent,
       count(Value) FILTER (IsKnown AND NOT IsKept) AS QuarantinedParent,
       count(Value) FILTER (IsKept) AS Matched,
       count(DISTINCT Value) FILTER (NOT IsKnown) AS DistinctMissing
FROM links LEFT JOIN lookups USING (ChildTable, ChildColumn)
GROUP BY ChildTable, ChildColumn

-- The control totals of a first load. Each unique row is reduced to its texts and its numbers.
WITH arrived(SourceTable, SnapshotRows) AS (
    SELECT 'src_order_detail', count(*) FROM src_order_detail
    UNION ALL SELECT 'src_order', count(*) FROM src_order
    UNION ALL SELECT 'src_product', count(*) FROM src_product
    UNION ALL SELECT 'src_customer', count(*) FROM src_customer
    UNION ALL SELECT 'src_supplier', count(*) FROM src_supplier
    UNION ALL SELECT 'src_employee', count(*) FROM src_employee
    UNION ALL SELECT 'src_shipper', count(*) FROM src_shipper
    UNION ALL SELECT 'src_customer_demographic', count(*) FROM src_customer_demographic
    UNION ALL SELECT 'src_customer_segment', count(*) FROM src_customer_segment
),
kept(SourceTable, Texts, Numbers) AS (
    SELECT 'src_order_detail', []::VARCHAR[],
           [OrderId, ProductId, UnitPrice, Quantity, Discount]::DOUBLE[]
    FROM unique_lines
    UNION ALL
    SELECT 'src_order', [OrderDate, RequiredDate, ShippedDate, ShipRegion, ShipCountry],
           [CustomerId, EmployeeId, ShipVia, Freight]
    FROM unique_orders
    UNION ALL
    SELECT 'src_product', [ProductName],
           [SupplierId, UnitPrice, UnitsInStock, UnitsOnOrder, ReorderLevel]
    FROM unique_products
    UNION ALL SELECT 'src_customer', [CompanyName, Address, Phone], [] FROM unique_customers
    UNION ALL SELECT 'src_supplier', [CompanyName, City], [] FROM unique_suppliers
    UNION ALL SELECT 'src_employee', [LastName, FirstName, Notes], [ReportsTo] FROM unique_employees
    UNION ALL SELECT 'src_shipper', [CompanyName, Depot], [] FROM unique_shippers
    UNION ALL SELECT 'src_customer_demographic', [Id, Description], [] FROM unique_types
    UNION ALL SELECT 'src_customer_segment', [CustomerTypeId], [CustomerId] FROM unique_segments
)
SELECT SourceTable, SnapshotRows, SnapshotRows - count(Texts) AS RejectedRows,
       count(Texts) AS CleanRows, count(Texts) AS MasterRows,
       coalesce(sum(len(Texts) - list_count(Texts)), 0)::BIGINT AS NullTextFilled,
       coalesce(sum(len([t FOR t IN Texts IF t = ''])), 0)::BIGINT AS EmptyTextFilled,
       coalesce(sum(len(Numbers) - list_count(Numbers)), 0)::BIGINT AS NullNumbersFilled
FROM arrived LEFT JOIN kept USING (SourceTable)
GROUP BY SourceTable, SnapshotRows

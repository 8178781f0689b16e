-- Every bigint or text column against the Ids of every table whose Id has that type.
WITH candidates AS (
    SELECT ChildTable, unnest(split(Columns, ' ')) AS ChildColumn, IsText
    FROM (VALUES
        ('src_order_detail', 'OrderId ProductId', false),
        ('src_order', 'CustomerId EmployeeId ShipVia', false),
        ('src_order', 'OrderDate RequiredDate ShippedDate ShipRegion ShipCountry', true),
        ('src_product', 'SupplierId', false),
        ('src_product', 'ProductName', true),
        ('src_customer', 'CompanyName Address Phone', true),
        ('src_supplier', 'CompanyName City', true),
        ('src_employee', 'ReportsTo', false),
        ('src_employee', 'LastName FirstName Notes', true),
        ('src_shipper', 'CompanyName Depot', true),
        ('src_customer_demographic', 'Description', true),
        ('src_customer_segment', 'CustomerId', false),
        ('src_customer_segment', 'CustomerTypeId', true)
    ) AS t(ChildTable, Columns, IsText)
),
cells AS (
    UNPIVOT (
        SELECT 'src_order_detail' AS Source, COLUMNS(*)::VARCHAR FROM src_order_detail
        UNION ALL BY NAME SELECT 'src_order' AS Source, COLUMNS(*)::VARCHAR FROM src_order
        UNION ALL BY NAME SELECT 'src_product' AS Source, COLUMNS(*)::VARCHAR FROM src_product
        UNION ALL BY NAME SELECT 'src_customer' AS Source, COLUMNS(*)::VARCHAR FROM src_customer
        UNION ALL BY NAME SELECT 'src_supplier' AS Source, COLUMNS(*)::VARCHAR FROM src_supplier
        UNION ALL BY NAME SELECT 'src_employee' AS Source, COLUMNS(*)::VARCHAR FROM src_employee
        UNION ALL BY NAME SELECT 'src_shipper' AS Source, COLUMNS(*)::VARCHAR FROM src_shipper
        UNION ALL BY NAME SELECT 'src_customer_demographic' AS Source, COLUMNS(*)::VARCHAR
        FROM src_customer_demographic
        UNION ALL BY NAME SELECT 'src_customer_segment' AS Source, COLUMNS(*)::VARCHAR
        FROM src_customer_segment
    ) ON COLUMNS(* EXCLUDE (Source)) INTO NAME Name VALUE Cell
),
counts AS (
    SELECT ChildTable, ChildColumn, ParentTable, count(c.Cell) AS ChildRows,
           count(p.Cell) AS MatchedRows, count(DISTINCT p.Cell) AS MatchedValues
    FROM candidates
    JOIN (SELECT DISTINCT ChildTable AS ParentTable FROM candidates)
        ON IsText = (ParentTable = 'src_customer_demographic')
    LEFT JOIN cells AS c ON c.Source = ChildTable AND c.Name = ChildColumn
    LEFT JOIN cells AS p ON p.Source = ParentTable AND p.Name = 'Id' AND p.Cell = c.Cell
    GROUP BY ALL
),
judged AS (
    SELECT counts.*, MatchedValues / ParentRows AS Coverage,
           MatchedRows > 0 AND 10 * MatchedRows >= 9 * ChildRows AS Qualifies
    FROM counts
    LEFT JOIN (SELECT Source, count(*) AS ParentRows FROM cells WHERE Name = 'Id' GROUP BY 1)
        ON Source = ParentTable
)
SELECT * EXCLUDE (Qualifies),
       Qualifies AND row_number() OVER (
           PARTITION BY ChildTable, ChildColumn ORDER BY Qualifies DESC, Coverage DESC, ParentTable
       ) = 1 AS IsProposed
FROM judged

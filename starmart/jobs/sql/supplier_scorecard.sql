-- Stock and sales per supplier.
WITH stock AS (
    SELECT SupplierId AS Id, count(*) AS Products,
           count(*) FILTER (UnitsInStock < ReorderLevel) AS UnderReorder,
           sum(UnitsOnOrder::BIGINT - UnitsInStock) FILTER (UnitsOnOrder > UnitsInStock)
               AS Backordered
    FROM unique_products GROUP BY SupplierId
),
sales AS (
    SELECT SupplierId AS Id, count(DISTINCT OrderId) AS Orders, sum(Quantity) AS Units,
           sum(Amount) AS Sales
    FROM unique_lines AS l JOIN unique_products AS p ON p.Id = l.ProductId GROUP BY SupplierId
)
SELECT Id AS SupplierId, CompanyName, coalesce(Products, 0) AS Products,
       coalesce(UnderReorder, 0) AS UnderReorder,
       coalesce(Backordered, 0)::BIGINT AS UnitsBackordered,
       coalesce(Orders, 0) AS Orders, coalesce(Units, 0)::BIGINT AS Quantity,
       coalesce(Sales, 0)::DOUBLE AS NetAmt
FROM unique_suppliers LEFT JOIN stock USING (Id) LEFT JOIN sales USING (Id)

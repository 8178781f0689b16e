-- Products with more on order than in stock.
SELECT Id AS ProductId, ProductName, UnitsOnOrder::BIGINT - UnitsInStock AS UnitsBackordered,
       row_number() OVER (ORDER BY UnitsBackordered, Id) AS Position
FROM clean_products WHERE UnitsOnOrder > UnitsInStock

-- Every clean product with its supplier.
SELECT ProductKey, p.Id AS ProductId, ProductName, SupplierId, UnitPrice, UnitsInStock,
       UnitsOnOrder,
       ReorderLevel, SupplierKey, CompanyName, City
FROM clean_products AS p LEFT JOIN clean_suppliers AS s ON s.Id = p.SupplierId

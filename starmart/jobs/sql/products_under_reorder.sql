-- Products below their reorder level.
SELECT Id AS ProductId, ProductName, UnitsInStock, ReorderLevel,
       ReorderLevel::BIGINT - UnitsInStock AS UnitSlack, UnitSlack AS Delta,
       'Difference ' || Delta AS DeltaText, row_number() OVER (ORDER BY Delta, Id) AS Position
FROM clean_products WHERE UnitsInStock < ReorderLevel

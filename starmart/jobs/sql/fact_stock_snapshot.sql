-- Stock per dump and supplier.
SELECT LoadNo, coalesce(SupplierId, -1) AS SupplierId, count(*) AS Products,
       coalesce(sum(p.UnitsInStock), 0)::BIGINT AS UnitsInStock,
       coalesce(sum(UnitPrice::DECIMAL(30, 2) * p.UnitsInStock), 0)::DOUBLE AS StockValue,
       count(*) FILTER (p.UnitsInStock < ReorderLevel) AS UnderReorder,
       sum(greatest(UnitsOnOrder::BIGINT - p.UnitsInStock, 0))::BIGINT AS UnitsBackordered
FROM (SELECT DISTINCT ON (Id, LoadNo) * FROM product_snapshots) AS p
GROUP BY ALL

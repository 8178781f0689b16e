-- The low readings whose nearest earlier reading is not low.
WITH readings AS (
    SELECT DISTINCT Id, LoadNo, UnitsInStock, ReorderLevel, UnitsInStock < ReorderLevel AS IsLow
    FROM product_snapshots WHERE IsLow IS NOT NULL
)
SELECT r.Id AS ProductId, r.LoadNo, r.UnitsInStock, r.ReorderLevel,
       r.ReorderLevel::BIGINT - r.UnitsInStock AS Delta
FROM readings AS r ASOF LEFT JOIN readings AS e ON e.Id = r.Id AND r.LoadNo > e.LoadNo
WHERE r.IsLow AND e.IsLow IS NOT TRUE

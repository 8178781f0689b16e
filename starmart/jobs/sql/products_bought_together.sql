-- All pairs of products in at least five baskets.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY ProductId) AS Support
    FROM (SELECT DISTINCT OrderId, ProductId FROM src_order_detail)
    WHERE OrderId IS NOT NULL AND ProductId IS NOT NULL
)
SELECT a.ProductId AS ProductA, b.ProductId AS ProductB, count(*) AS Orders, a.Support AS OrdersA,
       b.Support AS OrdersB,
       count(*) * (SELECT count(DISTINCT OrderId) FROM items) / (a.Support * b.Support) AS Lift
FROM items AS a JOIN items AS b ON a.OrderId = b.OrderId AND a.ProductId < b.ProductId
GROUP BY a.ProductId, b.ProductId, a.Support, b.Support
HAVING count(*) >= 5

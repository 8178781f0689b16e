-- Sets grow by one larger Id per step, for as long as 20 baskets hold them.
WITH RECURSIVE items AS (
    SELECT DISTINCT OrderId, ProductId FROM src_order_detail
    WHERE OrderId IS NOT NULL AND ProductId IS NOT NULL
),
occurrences AS (
    SELECT OrderId, [ProductId] AS Products FROM items
    UNION ALL
    SELECT o.OrderId, list_append(Products, ProductId)
    FROM occurrences AS o JOIN items AS i ON i.OrderId = o.OrderId AND ProductId > Products[-1]
    QUALIFY count(*) OVER (PARTITION BY Products, ProductId) >= 20
)
SELECT array_to_string(Products, ',') AS ProductIds, len(Products)::INT AS SetSize,
       count(*) AS Orders
FROM occurrences WHERE len(Products) >= 3 GROUP BY Products

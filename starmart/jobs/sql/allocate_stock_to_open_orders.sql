-- Each open line takes what the lines before it have left of its product's stock, then of its inflow.
WITH queued AS (
    SELECT l.Id, OrderId, ProductId, Quantity,
           greatest(coalesce(UnitsInStock, 0), 0)::BIGINT AS Stock,
           greatest(coalesce(UnitsOnOrder, 0), 0)::BIGINT AS Incoming,
           sum(Quantity) OVER (PARTITION BY ProductId ORDER BY Due NULLS LAST, OrderId, l.Id)
               - Quantity AS Earlier
    FROM unique_lines AS l
    JOIN unique_orders AS o ON o.Id = OrderId
    LEFT JOIN unique_products AS p ON p.Id = ProductId
    WHERE Quantity > 0 AND ShippedDate IS NULL
),
served AS (
    SELECT Id, OrderId, ProductId, Quantity,
           least(Quantity, greatest(Stock - Earlier, 0))::INT AS FromStock,
           least(Quantity - FromStock,
                 greatest(Incoming - greatest(Earlier - Stock, 0), 0))::INT AS FromOnOrder,
           Quantity - FromStock - FromOnOrder AS Shortfall
    FROM queued
)
SELECT *, CASE WHEN max(Shortfall) OVER whole_order > 0 THEN 'short'
               WHEN max(FromOnOrder) OVER whole_order > 0 THEN 'waiting'
               ELSE 'ready' END AS OrderStatus
FROM served
WINDOW whole_order AS (PARTITION BY OrderId)

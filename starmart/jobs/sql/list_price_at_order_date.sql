-- Each line with the highest load of its product up to its order day.
SELECT l.Id, p.LoadNo, p.UnitPrice AS ListPrice, l.UnitPrice - p.UnitPrice AS PriceGap
FROM src_order_detail AS l
LEFT JOIN dated_orders AS o ON o.Id = l.OrderId
LEFT JOIN product_snapshots AS p ON p.Id = l.ProductId AND p.LoadedAt::DATE <= o.Placed
QUALIFY row_number() OVER (PARTITION BY l.Id ORDER BY p.LoadNo DESC) = 1

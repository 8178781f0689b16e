-- Orders outer-joined with their lines.
SELECT coalesce(o.Id, l.OrderId) AS OrderId, o.Id IS NOT NULL AS HasOrder, CustomerId, OrderDate,
       count(l.Id) AS Lines, coalesce(sum(Quantity), 0)::BIGINT AS Quantity,
       coalesce(sum(Amount), 0)::DOUBLE AS NetAmt
FROM src_order AS o FULL JOIN priced_lines AS l ON l.OrderId = o.Id
WHERE coalesce(o.Id, l.OrderId) IS NOT NULL GROUP BY ALL

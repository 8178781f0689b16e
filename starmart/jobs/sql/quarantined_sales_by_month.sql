-- The lines that are not unique, by order month; each group's first copy could be released.
SELECT date_trunc('month', Placed)::DATE AS OrderMonth, count(*) FILTER (Copy = 1) AS Groups,
       count(*) AS Copies, sum(Amount)::DOUBLE AS WithheldAmt,
       (sum(Amount) FILTER (Copy = 1))::DOUBLE AS RecoverableAmt
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY OrderId, ProductId, UnitPrice, Quantity, Discount) AS Copy
    FROM priced_lines ANTI JOIN unique_lines USING (Id)
) AS l
LEFT JOIN dated_orders AS o ON o.Id = l.OrderId
GROUP BY ALL

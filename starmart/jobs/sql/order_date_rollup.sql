-- Units and sales per order day, with the calendar.
SELECT OrderDateKey, Quantity, TotalAmt, d.* EXCLUDE (OrderDateKey)
FROM (
    SELECT OrderDateKey, sum(Quantity)::BIGINT AS Quantity, sum(Total)::DOUBLE AS TotalAmt
    FROM sold_lines GROUP BY ALL
)
JOIN (SELECT COLUMNS('(.*)') AS "Order\1" FROM calendar) AS d USING (OrderDateKey)

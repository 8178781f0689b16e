-- The calendar with the raw orders of each day.
SELECT c.*, count(o.Id) AS Orders
FROM calendar AS c LEFT JOIN src_order AS o ON o.OrderDate = c.Date
GROUP BY ALL

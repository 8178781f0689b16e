-- The short calendar with the raw orders of each day.
SELECT DateKey AS Key, c.Date::DATE AS Date, DayNameFull AS DayName, MonthNum AS Month, Day, Year,
       Week, Quarter, Half AS Year_half, count(o.Id) AS Orders
FROM calendar AS c LEFT JOIN src_order AS o ON o.OrderDate = c.Date
GROUP BY ALL

-- Each of an order's three dates with its verdict.
SELECT DateColumn,
       CASE WHEN Written IS NULL THEN 'null'
            WHEN Written = '' THEN 'empty'
            WHEN Written IN (SELECT text FROM valid) THEN 'valid'
            WHEN regexp_full_match(Written, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'not_in_calendar'
            WHEN Written[:10] IN (SELECT text FROM valid) THEN 'extra_text'
            ELSE 'other' END AS Verdict,
       count(DISTINCT o.Id) AS Orders, count(l.Id) AS Lines
FROM (
    SELECT Id, unnest(['OrderDate', 'RequiredDate', 'ShippedDate']) AS DateColumn,
           unnest([OrderDate, RequiredDate, ShippedDate]) AS Written
    FROM src_order
) AS o
LEFT JOIN src_order_detail AS l ON l.OrderId = o.Id
GROUP BY 1, 2

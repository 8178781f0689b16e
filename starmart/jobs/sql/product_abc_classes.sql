-- Products by descending sales, with their cumulative share.
SELECT ProductId, Sales::DOUBLE AS NetAmt, Position, UpToHere::DOUBLE / Whole AS CumulativeShare,
       CASE WHEN 100 * (UpToHere - Sales) < 80 * Whole THEN 'A'
            WHEN 100 * (UpToHere - Sales) < 95 * Whole THEN 'B' ELSE 'C' END AS AbcClass
FROM (
    SELECT *, row_number() OVER best AS Position, sum(Sales) OVER best AS UpToHere,
           sum(Sales) OVER () AS Whole
    FROM (SELECT ProductId, sum(Amount) AS Sales FROM unique_lines GROUP BY ProductId)
    WHERE ProductId IS NOT NULL AND Sales > 0
    WINDOW best AS (ORDER BY Sales DESC, ProductId)
)

-- Every customer against every other. Two names are one edit apart if they agree again after the
-- first place where they differ. The join keeps only names with the same start or the same end,
-- which one edit cannot both change unless the names are very short.
WITH names AS (
    SELECT Id, regexp_replace(lower(CompanyName), '[ .,]', '', 'g') AS Name FROM src_customer
    WHERE Name NOT IN ('', 'null', 'unknownvalue')
),
pairs AS (
    SELECT a.Id AS IdA, b.Id AS IdB, a.Name AS x, b.Name AS y,
           [i FOR i IN range(1, length(x) + 2) IF x[i] != y[i]][1] AS Place
    FROM names AS a JOIN names AS b ON a.Id < b.Id
    WHERE abs(length(a.Name) - length(b.Name)) <= 1
      AND (length(a.Name) < 8 OR a.Name[:3] = b.Name[:3] OR a.Name[-3:] = b.Name[-3:])
)
SELECT IdA, IdB, (x != y)::INT AS Distance
FROM pairs
WHERE x = y OR x[Place + 1:] IN (y[Place + 1:], y[Place:]) OR x[Place:] = y[Place + 1:]

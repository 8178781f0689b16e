-- Runs of dumps: within one, the dump's rank and the rank among equal rows advance together.
WITH loads AS (
    SELECT LoadNo, row_number() OVER (ORDER BY LoadNo) AS Step
    FROM (SELECT DISTINCT LoadNo FROM product_snapshots)
),
runs AS (
    SELECT Id, ProductName, SupplierId, UnitPrice, min(LoadNo) AS FromLoadNo, max(Step) AS LastStep
    FROM (
        SELECT *, Step - dense_rank() OVER (
            PARTITION BY Id, ProductName, SupplierId, UnitPrice ORDER BY Step) AS Run
        FROM product_snapshots JOIN loads USING (LoadNo)
    )
    GROUP BY Id, ProductName, SupplierId, UnitPrice, Run
)
SELECT Id AS ProductId, (row_number() OVER (PARTITION BY Id ORDER BY FromLoadNo))::INT AS VersionNo,
       ProductName, SupplierId, UnitPrice, FromLoadNo, LoadNo AS ToLoadNo,
       LoadNo IS NULL AS IsCurrent
FROM runs LEFT JOIN loads ON Step = LastStep + 1

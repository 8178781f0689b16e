-- The product dimension before and after the newest dump.
WITH versions AS (
    SELECT IsNew, Id, min(LoadNo) AS FirstLoadNo, arg_max(Filled, LoadNo) AS Latest
    FROM staged_products, (VALUES (true), (false)) AS t(IsNew)
    WHERE NOT Rejected AND (IsNew OR LoadNo < (SELECT max(LoadNo) FROM product_snapshots))
    GROUP BY IsNew, Id
),
flattened AS (
    SELECT row_number() OVER (PARTITION BY IsNew ORDER BY FirstLoadNo, v.Id) - 1 AS ProductKey,
           v.Id AS ProductId, Latest.*, SupplierKey, CompanyName, City, IsNew
    FROM versions AS v LEFT JOIN clean_suppliers AS s ON s.Id = Latest.SupplierId
)
SELECT * EXCLUDE (IsNew),
       CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(IsNew) THEN 'added'
            ELSE 'removed' END AS Change
FROM flattened GROUP BY ALL

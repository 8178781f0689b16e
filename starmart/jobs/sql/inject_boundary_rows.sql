-- The products and two rows beyond their maxima.
WITH tops AS (
    SELECT if(count(COLUMNS(* EXCLUDE (ProductName))) = count(*),
              max(COLUMNS(* EXCLUDE (ProductName))), NULL)::DECIMAL(30, 2)
    FROM src_product
)
SELECT *, 'source' AS Origin FROM src_product
UNION ALL
SELECT try_cast(coalesce(Id + Step, 1111) AS BIGINT), Text,
       try_cast(coalesce(SupplierId + Step, 1111) AS BIGINT),
       try_cast(coalesce(UnitPrice + Step, 1111) AS DECIMAL(12, 2)),
       try_cast(coalesce(COLUMNS('^Units|ReorderLevel') + Step, 1111) AS INT), Origin
FROM tops, (VALUES ('null_row', 'NULL', 2), ('value_row', 'a', 1)) AS added(Origin, Text, Step)

-- The dumped product rows that equal a current one; INTERSECT treats nulls as equal.
SELECT * EXCLUDE (LoadedAt)
FROM product_snapshots
SEMI JOIN (
    SELECT * EXCLUDE (LoadedAt) FROM product_snapshots
    INTERSECT
    SELECT * FROM src_product, (SELECT DISTINCT LoadNo FROM product_snapshots)
) USING (Id, LoadNo)

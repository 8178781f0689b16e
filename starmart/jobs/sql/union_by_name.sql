-- The product dumps and the current products.
SELECT * EXCLUDE (LoadedAt) FROM product_snapshots UNION ALL BY NAME FROM src_product

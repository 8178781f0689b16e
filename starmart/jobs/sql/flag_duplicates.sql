-- Every line with its group of copies.
SELECT Id, count(*) OVER copies > 1 AS IsDuplicate, count(*) OVER copies AS Copies,
       min(Id) OVER copies AS FirstId
FROM src_order_detail
WINDOW copies AS (PARTITION BY OrderId, ProductId, UnitPrice, Quantity, Discount)

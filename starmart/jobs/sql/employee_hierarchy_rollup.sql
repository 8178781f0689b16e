-- Every employee with every manager above them, themselves included.
WITH RECURSIVE chain AS (
    SELECT Id AS Member, Id AS Boss, ReportsTo FROM src_employee
    UNION
    SELECT Member, e.Id, e.ReportsTo FROM chain AS c JOIN src_employee AS e ON e.Id = c.ReportsTo
),
places AS (
    SELECT Member AS Boss, (count(*) - 1)::INT AS Depth, max(c.Boss) FILTER (e.Id IS NULL) AS TopId
    FROM chain AS c LEFT JOIN src_employee AS e ON e.Id = c.ReportsTo
    GROUP BY Member HAVING TopId IS NOT NULL
),
own AS (
    SELECT EmployeeId AS Member, count(DISTINCT o.Id) AS Orders, sum(Amount) AS Sales
    FROM src_order AS o LEFT JOIN priced_lines AS l ON l.OrderId = o.Id GROUP BY EmployeeId
)
SELECT Boss AS EmployeeId, Depth, TopId, count(*) AS TeamSize,
       coalesce(sum(Orders), 0)::BIGINT AS TeamOrders, coalesce(sum(Sales), 0)::DOUBLE AS TeamNetAmt
FROM chain LEFT JOIN own USING (Member) LEFT JOIN places USING (Boss)
GROUP BY ALL

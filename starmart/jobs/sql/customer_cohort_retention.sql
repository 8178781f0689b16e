-- Every order with the month of its customer's first one.
WITH members AS (
    SELECT CustomerId, Placed,
           date_trunc('month', min(Placed) OVER (PARTITION BY CustomerId))::DATE AS CohortMonth
    FROM unique_orders WHERE CustomerId IS NOT NULL AND Placed IS NOT NULL
),
cohorts AS (SELECT CohortMonth, count(DISTINCT CustomerId) AS CohortSize FROM members GROUP BY ALL)
SELECT CohortMonth, date_diff('month', CohortMonth, Placed)::INT AS MonthsSince,
       count(DISTINCT CustomerId) AS ActiveCustomers, count(*) AS Orders, CohortSize,
       ActiveCustomers / CohortSize AS Retention
FROM members JOIN cohorts USING (CohortMonth)
GROUP BY CohortMonth, MonthsSince, CohortSize

-- Scores from each customer's rank, worst first.
SELECT CustomerId, RecencyDays, Orders, Sales::DOUBLE AS NetAmt,
       (1 + 5 * (rank() OVER (ORDER BY RecencyDays DESC) - 1) // Everyone)::INT AS RecencyScore,
       (1 + 5 * (rank() OVER (ORDER BY Orders) - 1) // Everyone)::INT AS FrequencyScore,
       (1 + 5 * (rank() OVER (ORDER BY Sales) - 1) // Everyone)::INT AS MonetaryScore
FROM (
    SELECT CustomerId, (max(max(Placed)) OVER () - max(Placed))::INT AS RecencyDays,
           count(DISTINCT o.Id) AS Orders, coalesce(sum(Amount), 0) AS Sales,
           count(*) OVER () AS Everyone
    FROM unique_orders AS o LEFT JOIN unique_lines AS l ON l.OrderId = o.Id
    WHERE CustomerId IS NOT NULL AND Placed IS NOT NULL GROUP BY CustomerId
)

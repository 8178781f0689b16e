-- The calendar three times, once under each role's prefix.
SELECT COLUMNS('(.*)') AS "Order\1", COLUMNS('(.*)') AS "Required\1", COLUMNS('(.*)') AS "Shipped\1"
FROM calendar

-- The history rows that have a position.
SELECT *
FROM transaction_history
WHERE location_1 IS NOT NULL AND location_2 IS NOT NULL AND NOT (location_1 = 0 AND location_2 = 0)

-- The archived transactions that can be scored, with their ten-second window of arrival.
SELECT * EXCLUDE (fault), time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start
FROM checked_transactions
WHERE fault IS NULL

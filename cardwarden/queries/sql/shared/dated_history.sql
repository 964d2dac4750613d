-- The history with the UTC day of each row's time.
SELECT *, make_timestamp(floor(transaction_time)::BIGINT * 1000)::DATE AS event_day
FROM transaction_history

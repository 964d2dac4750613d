-- Transactions with their profile and window statistics, once for each way in which the queries cut windows.
WITH cuts AS (
    SELECT 'arrival' AS cut, * REPLACE (time_bucket(to_seconds(seconds), arrived_at) AS window_start),
        dense_rank() OVER (ORDER BY seq) AS place
    FROM valid_transactions, (VALUES (5), (10), (30), (60), (300)) lengths(seconds)
    UNION ALL BY NAME
    SELECT 'event_time' AS cut, 10 AS seconds,
        * REPLACE (to_timestamp(floor(floor(transaction_time) / 10000) * 10) AS window_start),
        row_number() OVER (ORDER BY transaction_time, seq) AS place
    FROM valid_transactions
    UNION ALL BY NAME
    SELECT 'planted' AS cut, 10 AS seconds, *, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start,
        row_number() OVER (ORDER BY seq, copy_no) AS place
    FROM inject_anomalies
), steps AS (
    SELECT *, transaction_time - lag(transaction_time) OVER in_order AS gap,
        greatest(location_1 - lag(location_1) OVER in_order, location_2 - lag(location_2) OVER in_order) AS rise,
        greatest(lag(location_1) OVER in_order - location_1, lag(location_2) OVER in_order - location_2) AS fall
    FROM cuts
    WINDOW in_order AS (PARTITION BY cut, seconds, card_id, window_start ORDER BY place)
)
SELECT steps.*,
    coalesce(avg_amount, 0) AS avg_amount, coalesce(avg_loc1, 0) AS avg_loc1, coalesce(avg_loc2, 0) AS avg_loc2,
    coalesce(avg_time, 0) AS avg_time, coalesce(last_limit, 0) AS last_limit,
    count(*) OVER whole AS n_rows,
    count(*) FILTER (amount <= 1) OVER whole AS n_micro,
    count(*) FILTER (amount % 100 = 0) OVER whole AS n_rounded,
    count(*) OVER (PARTITION BY cut, seconds, card_id, window_start, amount) AS n_same,
    CASE WHEN count(*) OVER whole >= 3 THEN avg(gap) OVER whole ELSE 0 END AS avg_diffs,
    greatest(max(rise) OVER whole, 0) AS max_diff,
    greatest(max(fall) OVER whole, 0) AS max_fall
FROM steps LEFT JOIN card_profile USING (card_id)
WINDOW whole AS (PARTITION BY cut, seconds, card_id, window_start)

WITH complete AS (
    SELECT *, transaction_time > max(transaction_time) OVER () - 7 * 86400000 AS recent
    FROM transaction_history
    WHERE transaction_time IS NOT NULL AND amount IS NOT NULL AND location_1 IS NOT NULL AND location_2 IS NOT NULL
)
SELECT card_id, count(*) FILTER (NOT recent) AS n_baseline, count(*) FILTER (recent) AS n_recent,
    avg(amount) FILTER (NOT recent) AS baseline_amount, avg(amount) FILTER (recent) AS recent_amount,
    greatest(
        abs(avg(location_1) FILTER (recent) - avg(location_1) FILTER (NOT recent)),
        abs(avg(location_2) FILTER (recent) - avg(location_2) FILTER (NOT recent))
    ) AS shift_degrees,
    shift_degrees > 2 AS has_moved
FROM complete
WHERE recent OR anomaly_flag = 'N'
GROUP BY card_id
HAVING n_baseline > 0 AND n_recent > 0

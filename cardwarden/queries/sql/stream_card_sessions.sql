WITH gaps AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY card_id ORDER BY arrived_at) AS gap
    FROM valid_transactions
), numbered AS (
    SELECT *, count(*) FILTER (gap > 10000000) OVER (PARTITION BY card_id ORDER BY arrived_at) AS session_no FROM gaps
)
SELECT card_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS n_rows,
    count(*) FILTER (amount <= 1) AS n_micro, max(amount) AS max_amount, n_rows >= 10 AS is_burst
FROM numbered
GROUP BY card_id, session_no

WITH normal AS (
    SELECT *, transaction_time - lag(transaction_time) OVER (PARTITION BY card_id ORDER BY transaction_time) AS gap
    FROM sink_history
    WHERE anomaly_flag = 'N'
)
SELECT card_id, count(*) AS n_normal, avg(amount) AS avg_amount, avg(location_1) AS avg_loc1,
    avg(location_2) AS avg_loc2, coalesce(avg(gap), 0) AS avg_time,
    first(card_limit ORDER BY transaction_time DESC, card_limit DESC)::DOUBLE AS last_limit
FROM normal
GROUP BY card_id

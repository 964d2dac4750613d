WITH normal AS (
    SELECT *, transaction_time - lag(transaction_time) OVER (PARTITION BY card_id ORDER BY transaction_time) AS gap
    FROM transaction_history
    WHERE anomaly_flag = 'N'
)
SELECT card_id, count(*) AS n_normal,
    coalesce(avg(amount), 0) AS avg_amount,
    coalesce(avg(location_1), 0) AS avg_loc1,
    coalesce(avg(location_2), 0) AS avg_loc2,
    coalesce(avg(gap), 0) AS avg_time,
    coalesce(first(card_limit ORDER BY transaction_time DESC NULLS LAST, card_limit DESC NULLS LAST), 0)::DOUBLE
        AS last_limit
FROM normal
GROUP BY card_id

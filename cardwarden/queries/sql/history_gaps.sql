SELECT card_id, transaction_time,
    transaction_time - lag(transaction_time) OVER (PARTITION BY card_id ORDER BY transaction_time) AS gap_ms
FROM transaction_history
WHERE anomaly_flag = 'N' AND transaction_time IS NOT NULL
QUALIFY gap_ms IS NOT NULL

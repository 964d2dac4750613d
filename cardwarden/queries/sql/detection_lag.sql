WITH fraud AS (
    SELECT card_id, arrived_at, anomaly, amount::VARCHAR::DECIMAL(15, 2) AS cents,
        min(arrived_at) FILTER (anomaly = 'Y') OVER (PARTITION BY card_id) AS first_alert_at
    FROM snapshot_rows JOIN outcomes USING (seq)
    WHERE is_fraud
)
SELECT card_id, count(*) AS n_fraud, count(*) FILTER (anomaly = 'Y') AS n_flagged,
    min(arrived_at) AS first_fraud_at, first_alert_at,
    (epoch_us(first_alert_at) - epoch_us(min(arrived_at))) // 1000000 AS lag_seconds,
    coalesce(sum(cents) FILTER (first_alert_at IS NULL OR arrived_at < first_alert_at), 0) AS amount_before_alert
FROM fraud
GROUP BY card_id, first_alert_at

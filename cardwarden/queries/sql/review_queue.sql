WITH alerts AS (
    SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day, seq, card_id, anomaly_name, amount, is_fraud,
        (count(*) FILTER (is_fraud) OVER label + 1) / (count(is_fraud) OVER label + 2) AS fraud_rate
    FROM snapshot_rows LEFT JOIN outcomes USING (seq)
    WHERE anomaly = 'Y'
    WINDOW label AS (PARTITION BY anomaly_name)
)
SELECT arrival_day,
    (row_number() OVER (PARTITION BY arrival_day ORDER BY fraud_rate * amount DESC, seq))::INTEGER AS rank_no,
    seq, card_id, anomaly_name, amount, fraud_rate, fraud_rate * amount AS expected_loss
FROM alerts
WHERE is_fraud IS NULL
QUALIFY rank_no <= 100

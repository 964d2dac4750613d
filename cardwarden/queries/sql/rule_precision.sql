WITH labels AS (
    SELECT anomaly_name, count(*) AS n_rows, count(is_fraud) AS n_reviewed, count(*) FILTER (is_fraud) AS n_fraud
    FROM score_snapshot LEFT JOIN outcomes USING (seq)
    GROUP BY anomaly_name
)
SELECT *, n_fraud / nullif(n_reviewed, 0) AS fraud_rate, n_fraud / nullif(sum(n_fraud) OVER (), 0) AS fraud_share
FROM labels

WITH gaps AS (
    SELECT *,
        epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY card_id ORDER BY arrived_at, seq) AS gap
    FROM source_verdicts
    WHERE anomaly = 'Y'
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY card_id ORDER BY arrived_at, seq) AS case_no
    FROM gaps
)
SELECT first(seq ORDER BY arrived_at, seq) AS case_id, card_id, min(arrived_at) AS opened_at,
    max(arrived_at) AS last_alert_at, count(*) AS n_alerts, max(amount) AS max_amount,
    first(anomaly_name ORDER BY arrived_at, seq) AS first_label, count(DISTINCT anomaly_name) AS n_labels
FROM numbered
GROUP BY card_id, case_no

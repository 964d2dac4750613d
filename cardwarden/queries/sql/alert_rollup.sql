SELECT ['day_label', 'day', 'label', 'total'][grouping(day, label) + 1] AS level,
    coalesce(day, 'all') AS arrival_day, coalesce(label, 'all') AS anomaly_name,
    count(*) AS n_verdicts, count(*) FILTER (anomaly = 'Y') AS n_alerts, count(DISTINCT card_id) AS n_cards,
    n_alerts / n_verdicts AS alert_rate, coalesce(sum(amount) FILTER (anomaly = 'Y'), 0) AS alert_amount
FROM (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE::VARCHAR AS day, anomaly_name AS label, anomaly, card_id, amount
    FROM source_verdicts
)
GROUP BY CUBE (day, label)
HAVING n_verdicts > 0

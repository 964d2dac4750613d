SELECT anomaly_name,
    (row_number() OVER (PARTITION BY anomaly_name ORDER BY count(*) DESC, card_id))::INTEGER AS rank_no,
    card_id, count(*) AS n_alerts, max(amount) AS max_amount, max(arrived_at) AS last_alert_at
FROM source_verdicts
WHERE anomaly = 'Y'
GROUP BY anomaly_name, card_id
QUALIFY rank_no <= 10

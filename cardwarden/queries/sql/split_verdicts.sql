SELECT seq, CASE anomaly WHEN 'Y' THEN 'alerts' ELSE 'normal' END AS destination, anomaly_name, card_id, amount,
    transaction_time
FROM source_verdicts

SELECT coalesce(event_day::VARCHAR, 'unknown') AS event_day, count(*) AS n_rows,
    count(*) FILTER (anomaly_flag = 'N') AS n_normal, count(*) FILTER (anomaly_flag = 'Y') AS n_alerts,
    count(DISTINCT card_id) AS n_cards, sum(amount) AS total_amount
FROM dated_history
GROUP BY 1

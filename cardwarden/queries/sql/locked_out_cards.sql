SELECT card_id, last_normal_time, min(transaction_time) AS first_alert_time, max(transaction_time) AS last_alert_time,
    count(*) AS n_alerts, avg(location_1) AS streak_loc1, avg(location_2) AS streak_loc2
FROM (
    SELECT *, max(transaction_time) FILTER (anomaly_flag = 'N') OVER (PARTITION BY card_id) AS last_normal_time
    FROM transaction_history
)
WHERE anomaly_flag = 'Y' AND transaction_time > last_normal_time
GROUP BY card_id, last_normal_time
HAVING n_alerts >= 5 AND last_alert_time - first_alert_time >= 86400000

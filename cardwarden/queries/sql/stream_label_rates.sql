SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(15 * quarters_back) AS window_start, anomaly_name,
    count(*) AS n_verdicts, count(*) FILTER (anomaly = 'Y') AS n_alerts, max(amount) AS max_amount
FROM source_verdicts, range(4) quarters(quarters_back)
GROUP BY window_start, anomaly_name

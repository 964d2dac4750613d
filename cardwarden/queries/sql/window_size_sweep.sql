SELECT seconds AS window_seconds, anomaly_name, count(*) AS n_rows, count(DISTINCT (card_id, window_start)) AS n_windows
FROM labelled_rows
WHERE cut = 'arrival'
GROUP BY seconds, anomaly_name

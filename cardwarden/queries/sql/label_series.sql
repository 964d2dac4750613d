SELECT seq, label.anomaly_name AS series, display_name, colour, transaction_time, amount,
    count(*) OVER (PARTITION BY label.anomaly_name) AS n_points
FROM source_verdicts verdict
JOIN anomaly_labels label ON label.anomaly_name = CASE anomaly WHEN 'Y' THEN verdict.anomaly_name ELSE 'none' END
WHERE NOT (anomaly = 'Y' AND verdict.anomaly_name = 'none')

SELECT label.*, count(seq) AS n_verdicts, label.display_name || ': ' || count(seq) AS legend,
    (sum(count(seq)) OVER (PARTITION BY anomaly_name = 'none'))::BIGINT AS flag_total
FROM anomaly_labels label LEFT JOIN label_series ON series = anomaly_name
GROUP BY anomaly_name, label.display_name, label.colour

SELECT coalesce(kind, 'unplanted') AS planted_kind, anomaly_name, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share,
    anomaly_name = coalesce(kind || '_anomaly_flag', 'none') AS is_match
FROM labelled_rows
WHERE cut = 'planted'
GROUP BY kind, anomaly_name

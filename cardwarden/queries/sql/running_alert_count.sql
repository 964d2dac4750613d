SELECT seq, anomaly_name,
    count(*) FILTER (anomaly = 'Y') OVER (ORDER BY seq) AS alert_no,
    count(*) FILTER (anomaly = 'Y') OVER (PARTITION BY anomaly_name ORDER BY seq) AS label_no,
    count(*) FILTER (anomaly <> 'Y') OVER (ORDER BY seq) AS normal_so_far
FROM source_verdicts
QUALIFY anomaly = 'Y'

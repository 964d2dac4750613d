WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT seq, card_id, anomaly_name, arrived_at,
        row_number() OVER (PARTITION BY card_id, anomaly_name ORDER BY arrived_at, seq) AS alert_no
    FROM source_verdicts
    WHERE anomaly = 'Y'
), notified AS (
    SELECT *, 0::BIGINT AS n_suppressed FROM alerts WHERE alert_no = 1
    UNION ALL
    SELECT later.*, later.alert_no - notified.alert_no - 1
    FROM notified JOIN alerts later USING (card_id, anomaly_name)
    WHERE later.arrived_at >= notified.arrived_at + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (PARTITION BY later.card_id, later.anomaly_name ORDER BY later.alert_no) = 1
)
SELECT seq, card_id, anomaly_name, arrived_at, n_suppressed
FROM notified

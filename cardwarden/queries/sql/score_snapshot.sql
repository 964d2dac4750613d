SELECT seq, card_id, amount, anomaly_name, anomaly
FROM snapshot_rows

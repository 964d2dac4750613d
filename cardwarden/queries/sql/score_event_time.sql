SELECT seq, card_id, window_start, anomaly_name, anomaly
FROM labelled_rows
WHERE cut = 'event_time'

SELECT card_id, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start, count(*) AS n_rows, min(seq) AS first_seq,
    max(seq) AS last_seq, list(amount ORDER BY seq) AS amounts_window
FROM decode_transactions
GROUP BY card_id, window_start

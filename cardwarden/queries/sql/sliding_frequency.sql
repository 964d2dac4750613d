SELECT seq, card_id,
    count(*) OVER (PARTITION BY card_id ORDER BY epoch_us(arrived_at) RANGE 9999999 PRECEDING) AS n_trailing,
    count(*) OVER (PARTITION BY card_id, window_start) AS n_window, n_window < 10 AS missed
FROM valid_transactions
QUALIFY n_trailing >= 10

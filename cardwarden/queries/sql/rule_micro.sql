SELECT card_id, window_start, count(*) AS n_rows, count(*) FILTER (amount <= 1) AS n_micro,
    list(amount ORDER BY seq) AS amounts_window
FROM valid_transactions
GROUP BY card_id, window_start
HAVING n_micro >= 3

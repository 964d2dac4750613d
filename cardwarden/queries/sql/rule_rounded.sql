SELECT card_id, window_start, count(*) AS n_rows, count(*) FILTER (amount % 100 = 0) AS n_rounded,
    list(amount ORDER BY seq) AS amounts_window
FROM valid_transactions
GROUP BY card_id, window_start
HAVING n_rounded >= 3

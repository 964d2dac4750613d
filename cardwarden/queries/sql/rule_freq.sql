SELECT card_id, window_start, count(*) AS no_trx, min(seq) AS first_seq, max(seq) AS last_seq
FROM valid_transactions
GROUP BY card_id, window_start
HAVING no_trx >= 10

SELECT card_id, count(*) AS n_rows, sum(amount)::BIGINT AS total_amount, min(transaction_time) AS first_time,
    max(transaction_time) AS last_time
FROM ingest_transactions
GROUP BY card_id

WITH periods AS (
    SELECT card_id, card_limit, min(seq) AS first_seq, arg_min(arrived_at, seq) AS valid_from, count(*) AS n_rows,
        max(amount) AS max_amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY seq)
            - row_number() OVER (PARTITION BY card_id, card_limit ORDER BY seq) AS run
        FROM valid_transactions
    )
    GROUP BY card_id, card_limit, run
)
SELECT card_id, row_number() OVER in_order AS period_no, card_limit, lag(card_limit) OVER in_order AS previous_limit,
    valid_from, lead(valid_from) OVER in_order AS valid_to, n_rows, max_amount
FROM periods
WINDOW in_order AS (PARTITION BY card_id ORDER BY first_seq)

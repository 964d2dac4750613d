WITH payments AS (
    SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, amount::VARCHAR::DECIMAL(15, 2) AS paid
    FROM valid_transactions
), running AS (
    SELECT *, sum(paid) OVER (PARTITION BY card_id, arrival_day ORDER BY seq) AS spent FROM payments
)
SELECT card_id, arrival_day, min(seq) FILTER (spent > card_limit) AS crossing_seq,
    arg_min(spent, seq) FILTER (spent > card_limit) AS crossing_total, sum(paid) AS day_total,
    bool_and(paid <= card_limit) AS split_only
FROM running
GROUP BY card_id, arrival_day
HAVING crossing_seq IS NOT NULL

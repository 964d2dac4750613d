WITH recent AS (
    SELECT now.seq, now.card_id,
        count(*) FILTER (past.arrived_at >= now.arrived_at - INTERVAL 1 HOUR) AS n_1h,
        count(past.seq) AS n_24h,
        coalesce(sum(past.cents), 0) AS amount_24h,
        max(past.amount) AS max_amount_24h,
        count(DISTINCT past.cell) FILTER (past.location_1 <> 0 OR past.location_2 <> 0) AS n_cells_24h
    FROM valid_transactions AS now
    LEFT JOIN (
        SELECT *, amount::VARCHAR::DECIMAL(15, 2) AS cents, [floor(location_1)::INT, floor(location_2)::INT] AS cell
        FROM valid_transactions
    ) AS past ON past.card_id = now.card_id
        AND past.arrived_at < now.arrived_at AND past.arrived_at >= now.arrived_at - INTERVAL 24 HOUR
    GROUP BY ALL
), known AS (
    SELECT now.seq, arg_max(review.is_fraud, (review.reviewed_at, review.review_id)) AS is_fraud
    FROM valid_transactions AS now
    JOIN valid_transactions AS past ON past.card_id = now.card_id AND past.arrived_at < now.arrived_at
    JOIN fraud_reviews AS review ON review.seq = past.seq AND review.reviewed_at < now.arrived_at
    WHERE review.is_fraud IS NOT NULL
    GROUP BY now.seq, past.seq
)
SELECT *, (SELECT count(*) FROM known WHERE known.seq = recent.seq AND is_fraud) AS n_known_fraud
FROM recent

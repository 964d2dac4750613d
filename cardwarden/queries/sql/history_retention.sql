WITH counted AS (
    SELECT card_id, count(*) AS n_rows,
        count(*) FILTER (transaction_time < epoch_ms(TIMESTAMPTZ '2025-02-17 00:00:00Z')) AS n_archived
    FROM transaction_history
    GROUP BY card_id
)
SELECT card_id, n_rows - n_archived AS n_live, n_archived, coalesce(n_normal, 0) AS n_normal,
    coalesce(avg_amount, 0) AS avg_amount, coalesce(avg_loc1, 0) AS avg_loc1, coalesce(avg_loc2, 0) AS avg_loc2,
    coalesce(avg_time, 0) AS avg_time, coalesce(last_limit, 0) AS last_limit
FROM counted LEFT JOIN card_profile USING (card_id)

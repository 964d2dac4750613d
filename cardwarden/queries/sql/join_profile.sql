SELECT seq, card_id, amount, n_normal IS NULL AS is_cold,
    coalesce(avg_amount, 0) AS avg_amount, coalesce(avg_loc1, 0) AS avg_loc1, coalesce(avg_loc2, 0) AS avg_loc2,
    coalesce(avg_time, 0) AS avg_time, coalesce(last_limit, 0) AS last_limit
FROM valid_transactions LEFT JOIN card_profile USING (card_id)

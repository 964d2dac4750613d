SELECT seq, card_id, amount, CASE
    WHEN last_limit <> 0 AND last_limit < card_limit AND 0.85e0 * card_limit < amount AND amount < card_limit
        THEN 'limit_change'
    WHEN amount > card_limit THEN 'limit'
    WHEN avg_loc1 <> 0 AND avg_loc2 <> 0 AND (abs(location_1 - avg_loc1) > 2 OR abs(location_2 - avg_loc2) > 2)
        THEN 'geo'
    WHEN avg_amount > 0 AND amount > 5 * avg_amount THEN 'value'
    END || '_anomaly_flag' AS anomaly_name
FROM decode_transactions LEFT JOIN card_profile USING (card_id)
WHERE anomaly_name IS NOT NULL

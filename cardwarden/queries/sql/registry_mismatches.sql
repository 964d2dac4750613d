SELECT seq, unnest(list_where(['unknown_card', 'wrong_holder', 'limit_above_record', 'far_from_home'], [
    card.card_id IS NULL,
    (payment.user_id <> card.user_id) IS TRUE,
    (payment.card_limit > card.card_limit) IS TRUE,
    base_location_1 IS NOT NULL AND base_location_2 IS NOT NULL
        AND (abs(location_1 - base_location_1) > 2 OR abs(location_2 - base_location_2) > 2)
])) AS problem, payment.card_id
FROM valid_transactions payment
LEFT JOIN cards card ON card.card_id = payment.card_id
LEFT JOIN card_holders holder ON holder.user_id = card.user_id

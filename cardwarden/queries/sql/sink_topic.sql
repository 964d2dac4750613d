SELECT card_id, user_id, location_1, location_2, amount, card_limit, transaction_time
FROM valid_transactions

SELECT seq, arrived_at, card_id, user_id, location_1, location_2, amount, card_limit, transaction_time,
    make_timestamptz(trunc(transaction_time)::BIGINT * 1000) AS event_time
FROM message_objects JOIN checked_events USING (feed, seq)
WHERE feed = 'cards' AND fault IS NULL

SELECT seq, arrived_at, payload,
    CASE WHEN body IS NULL THEN 'malformed' ELSE fault END AS reason,
    CASE WHEN body IS NOT NULL THEN faulty_field END AS field
FROM message_objects JOIN checked_events USING (feed, seq)
WHERE feed = 'cards' AND fault IS NOT NULL

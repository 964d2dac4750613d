-- The messages of all three feeds; the body is null unless the payload is a JSON object.
SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
FROM (
    SELECT 'cards' AS feed, * FROM card_messages
    UNION ALL SELECT 'verdicts', * FROM verdict_messages
    UNION ALL SELECT 'counter', * FROM counter_messages
)

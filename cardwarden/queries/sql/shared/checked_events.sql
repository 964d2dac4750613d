-- The payment in each card or verdict message, with its first fault, if it has one.
WITH fields(place, field) AS (
    VALUES (1, 'card_id'), (2, 'user_id'), (3, 'location_1'), (4, 'location_2'), (5, 'amount'), (6, 'card_limit'),
        (7, 'transaction_time')
), found AS (
    SELECT feed, seq, place, field, CASE feed WHEN 'cards' THEN '$.' ELSE '$.event.' END || field AS path,
        json_type(body, path) AS kind, json_extract_string(body, path) AS text
    FROM message_objects, fields
    WHERE feed <> 'counter'
), judged AS (
    SELECT *, CASE
        WHEN text IS NULL THEN 'missing'
        WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR CASE
            WHEN field IN ('card_id', 'user_id') THEN kind = 'DOUBLE' OR try_cast(text AS BIGINT) IS NULL
            WHEN field = 'card_limit' THEN kind = 'DOUBLE' OR try_cast(text AS INTEGER) IS NULL
            WHEN field = 'amount' THEN try_cast(text AS DECIMAL(15, 2)) IS NULL
            WHEN field = 'transaction_time' THEN try_cast(text AS DECIMAL(17, 4)) IS NULL
            ELSE try_cast(text AS DECIMAL(10, 6)) IS NULL END THEN 'bad_value' END AS reason
    FROM found
)
SELECT feed, seq,
    first(field ORDER BY place) FILTER (reason IS NOT NULL) AS faulty_field,
    first(reason ORDER BY place) FILTER (reason IS NOT NULL) AS fault,
    try_cast(max(text) FILTER (field = 'card_id') AS BIGINT) AS card_id,
    try_cast(max(text) FILTER (field = 'user_id') AS BIGINT) AS user_id,
    try_cast(max(text) FILTER (field = 'location_1') AS DOUBLE) AS location_1,
    try_cast(max(text) FILTER (field = 'location_2') AS DOUBLE) AS location_2,
    try_cast(max(text) FILTER (field = 'amount') AS DOUBLE) AS amount,
    try_cast(max(text) FILTER (field = 'card_limit') AS INTEGER) AS card_limit,
    try_cast(max(text) FILTER (field = 'transaction_time') AS DOUBLE) AS transaction_time
FROM judged
GROUP BY feed, seq

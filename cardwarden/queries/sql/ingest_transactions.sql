-- A quoted number keeps its quotes in the raw text, so it does not convert.
WITH raw AS (
    SELECT body, list_transform(
        ['$.location_1', '$.location_2', '$.amount', '$.card_limit', '$.transaction_time'],
        lambda path: nullif(json_extract(body, path)::VARCHAR, 'null')
    ) AS texts
    FROM message_objects
    WHERE feed = 'cards'
        AND regexp_matches(json_extract(body, '$.card_id')::VARCHAR, '^"|^-?\d+$')
        AND regexp_matches(json_extract(body, '$.user_id')::VARCHAR, '^"|^-?\d+$')
), converted AS (
    SELECT texts, body ->> '$.card_id' AS card_id, body ->> '$.user_id' AS user_id,
        try_cast(texts[1] AS DECIMAL(10, 6)) AS location_1,
        try_cast(texts[2] AS DECIMAL(10, 6)) AS location_2,
        try_cast(trunc(try_cast(texts[3] AS DOUBLE)) AS INTEGER) AS amount,
        try_cast(trunc(try_cast(texts[4] AS DOUBLE)) AS INTEGER) AS card_limit,
        CASE WHEN trunc(try_cast(texts[5] AS DOUBLE)) BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(trunc(texts[5]::DOUBLE)::BIGINT * 1000) END AS transaction_time
    FROM raw
)
SELECT * EXCLUDE (texts)
FROM converted
WHERE length(card_id) <= 50 AND length(user_id) <= 50
    AND (texts[1] IS NULL OR location_1 IS NOT NULL) AND (texts[2] IS NULL OR location_2 IS NOT NULL)
    AND (texts[3] IS NULL OR amount IS NOT NULL) AND (texts[4] IS NULL OR card_limit IS NOT NULL)
    AND (texts[5] IS NULL OR transaction_time IS NOT NULL)

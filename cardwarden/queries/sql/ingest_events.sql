WITH raw AS (
    SELECT nullif(json_extract(body, '$.test_data')::VARCHAR, 'null') AS counter,
        nullif(json_extract(body, '$.event_timestamp')::VARCHAR, 'null') AS millis
    FROM message_objects
    WHERE feed = 'counter' AND body IS NOT NULL
)
SELECT try_cast(trunc(try_cast(counter AS DOUBLE)) AS INTEGER) AS test_data,
    CASE WHEN trunc(try_cast(millis AS DOUBLE)) BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamptz(trunc(millis::DOUBLE)::BIGINT * 1000) END AS event_timestamp
FROM raw
WHERE (counter IS NULL OR test_data IS NOT NULL) AND (millis IS NULL OR event_timestamp IS NOT NULL)

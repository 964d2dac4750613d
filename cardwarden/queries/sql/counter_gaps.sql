WITH counts AS (
    SELECT test_data::BIGINT AS value, count(*) AS n FROM ingest_events WHERE test_data IS NOT NULL GROUP BY value
), runs AS (
    SELECT 'lost' AS problem, value + 1 AS range_start, lead(value) OVER (ORDER BY value) - 1 AS range_end,
        0 AS n_messages
    FROM counts
    QUALIFY range_end >= range_start
    UNION ALL
    SELECT 'repeated', min(value), max(value), sum(n)::BIGINT
    FROM (SELECT *, value - row_number() OVER (ORDER BY value) AS run FROM counts WHERE n > 1)
    GROUP BY run
)
SELECT problem, range_start, range_end, range_end - range_start + 1 AS n_values, n_messages
FROM runs

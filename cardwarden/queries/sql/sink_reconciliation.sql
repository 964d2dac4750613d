WITH sides AS (
    SELECT 'both' AS side, * FROM (SELECT * FROM sink_history INTERSECT ALL SELECT * FROM transaction_history)
    UNION ALL SELECT 'feed', * FROM (SELECT * FROM sink_history EXCEPT ALL SELECT * FROM transaction_history)
    UNION ALL SELECT 'table', * FROM (SELECT * FROM transaction_history EXCEPT ALL SELECT * FROM sink_history)
)
SELECT coalesce(make_timestamp(floor(transaction_time)::BIGINT * 1000)::DATE::VARCHAR, 'unknown') AS event_day,
    count(*) FILTER (side = 'both') AS n_matched, count(*) FILTER (side = 'feed') AS n_feed_only,
    count(*) FILTER (side = 'table') AS n_table_only
FROM sides
GROUP BY event_day

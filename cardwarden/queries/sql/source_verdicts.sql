WITH readable AS (
    SELECT *, list_transform(
        ['$.avg_amount', '$.last_limit', '$.avg_time', '$.avg_diffs', '$.max_diff', '$.avg_loc1', '$.avg_loc2'],
        lambda path: CASE
            WHEN json_type(body, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND isfinite(try_cast(json_extract_string(body, path) AS DOUBLE))
            THEN json_extract_string(body, path)::DOUBLE END
    ) AS numbers
    FROM message_objects JOIN checked_events USING (feed, seq)
    WHERE feed = 'verdicts' AND fault IS NULL
        AND json_type(body, '$.anomaly_name') = 'VARCHAR' AND json_type(body, '$.anomaly') = 'VARCHAR'
)
SELECT seq, arrived_at, body ->> '$.anomaly_name' AS anomaly_name, body ->> '$.anomaly' AS anomaly,
    card_id, user_id, location_1, location_2, amount, card_limit, transaction_time,
    numbers[1] AS avg_amount, numbers[2] AS last_limit, numbers[3] AS avg_time, numbers[4] AS avg_diffs,
    CASE WHEN json_type(body, '$.no_trx') LIKE '%BIGINT' THEN try_cast(body ->> '$.no_trx' AS BIGINT) END AS no_trx,
    try_cast(body -> '$.amounts_window' AS DOUBLE[]) AS amounts_window,
    CASE WHEN json_type(body, '$.count') LIKE '%BIGINT' THEN try_cast(body ->> '$.count' AS BIGINT) END AS count,
    numbers[5] AS max_diff, numbers[6] AS avg_loc1, numbers[7] AS avg_loc2
FROM readable

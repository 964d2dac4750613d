WITH legs AS (
    SELECT seq, card_id, lag(seq) OVER trip AS previous_seq,
        transaction_time - lag(transaction_time) OVER trip AS gap_ms,
        radians(location_1) AS north, radians(lag(location_1) OVER trip) AS north_before,
        radians(location_2 - lag(location_2) OVER trip) AS turn
    FROM valid_transactions
    WHERE NOT (location_1 = 0 AND location_2 = 0) AND abs(location_1) <= 90 AND abs(location_2) <= 180
    WINDOW trip AS (PARTITION BY card_id ORDER BY transaction_time, seq)
)
SELECT seq, card_id, previous_seq,
    6371 * acos(greatest(-1, least(1, sin(north) * sin(north_before) + cos(north) * cos(north_before) * cos(turn))))
        AS distance_km,
    gap_ms
FROM legs
WHERE previous_seq IS NOT NULL AND distance_km > 100 AND (gap_ms = 0 OR distance_km / (gap_ms / 3600000) > 1000)

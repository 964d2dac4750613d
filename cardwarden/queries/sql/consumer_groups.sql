WITH published AS (
    SELECT seq, payload, CASE
        WHEN arrived_at < TIMESTAMPTZ '2025-03-11 10:00:00Z' THEN 1
        WHEN arrived_at < TIMESTAMPTZ '2025-03-11 16:00:00Z' THEN 2
        ELSE 3
    END AS part
    FROM card_messages
)
SELECT 'detector' AS group_name, seq, IF(part = 1, 1, 3) AS instalment, payload FROM published
UNION ALL
SELECT 'ingest', seq, part, payload FROM published WHERE part > 1

WITH RECURSIVE alerted AS (
    SELECT card_id, window_start, arg_min(anomaly_name, seq) AS anomaly_name
    FROM snapshot_rows
    WHERE anomaly = 'Y'
    GROUP BY ALL
), blocks(card_id, window_start) AS (
    SELECT card_id, min(window_start) FROM alerted GROUP BY card_id
    UNION ALL
    SELECT card_id, min(alerted.window_start)
    FROM blocks JOIN alerted USING (card_id)
    WHERE alerted.window_start >= blocks.window_start + INTERVAL 3610 SECOND
    GROUP BY card_id
), judged AS (
    SELECT seq, card_id, window_start, is_fraud, amount::VARCHAR::DECIMAL(15, 2) AS cents
    FROM valid_transactions LEFT JOIN outcomes USING (seq)
)
SELECT anomaly_name, count(DISTINCT (blocks.card_id, blocks.window_start)) AS n_blocks,
    count(DISTINCT blocks.card_id) AS n_cards, count(seq) AS n_declined,
    count(*) FILTER (is_fraud) AS n_fraud, count(*) FILTER (NOT is_fraud) AS n_honest,
    coalesce(sum(cents) FILTER (is_fraud), 0) AS fraud_amount,
    coalesce(sum(cents) FILTER (NOT is_fraud), 0) AS honest_amount
FROM blocks JOIN alerted USING (card_id, window_start)
LEFT JOIN judged ON judged.card_id = blocks.card_id
    AND judged.window_start > blocks.window_start AND judged.window_start < blocks.window_start + INTERVAL 3610 SECOND
GROUP BY anomaly_name

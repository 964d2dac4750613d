SELECT seq, card_id, amount, card_limit, avg_time, avg_diffs, 'close_to_limit' IN hits AS own_hit
FROM snapshot_rows
WHERE 'close_to_limit' IN flags

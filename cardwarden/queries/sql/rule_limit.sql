SELECT seq, card_id, amount, card_limit, 'limit' IN hits AS own_hit
FROM snapshot_rows
WHERE 'limit' IN flags

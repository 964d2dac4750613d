SELECT seq, card_id, amount, card_limit, last_limit, 'limit_change' IN hits AS own_hit
FROM snapshot_rows
WHERE 'limit_change' IN flags

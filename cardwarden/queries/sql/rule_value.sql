SELECT seq, card_id, amount, avg_amount, 'value' IN hits AS own_hit
FROM snapshot_rows
WHERE 'value' IN flags

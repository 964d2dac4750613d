SELECT seq, card_id, amount, n_same, n_rows, 'identical' IN hits AS own_hit
FROM snapshot_rows
WHERE 'identical' IN flags

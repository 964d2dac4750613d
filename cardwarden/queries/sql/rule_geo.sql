SELECT seq, card_id, location_1, location_2, avg_loc1, avg_loc2, 'geo' IN hits AS own_hit
FROM snapshot_rows
WHERE 'geo' IN flags

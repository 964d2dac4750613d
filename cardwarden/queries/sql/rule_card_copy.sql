SELECT card_id, window_start, n_rows, max_diff, min(seq) AS jump_seq
FROM snapshot_rows
WHERE max_diff > 3 AND rise = max_diff
GROUP BY ALL

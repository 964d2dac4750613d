SELECT card_id, window_start, n_rows, n_micro, n_rounded, max(n_same) AS max_repeats, avg_diffs, max_diff
FROM snapshot_rows
GROUP BY ALL

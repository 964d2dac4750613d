-- Whether each rule alone flags each row, for every whole threshold from 1 to 20.
WITH measures AS (
    SELECT seq, card_id, window_start, unnest([
        {rule_name: 'value', hit: avg_amount > 0 AND amount > threshold * avg_amount},
        {rule_name: 'geo', hit: avg_loc1 <> 0 AND avg_loc2 <> 0
            AND (abs(location_1 - avg_loc1) > threshold OR abs(location_2 - avg_loc2) > threshold)},
        {rule_name: 'card_copy', hit: max_diff > threshold},
        {rule_name: 'freq', hit: n_rows >= threshold},
        {rule_name: 'micro', hit: n_micro >= threshold},
        {rule_name: 'rounded', hit: n_rounded >= threshold},
        {rule_name: 'identical', hit: n_same >= threshold}
    ], recursive := true), threshold::INTEGER AS threshold
    FROM snapshot_rows, range(1, 21) thresholds(threshold)
)
SELECT seq, card_id, rule_name, threshold,
    bool_or(hit) OVER (PARTITION BY rule_name, threshold, card_id, window_start ORDER BY seq) AS flagged
FROM measures

-- The measured rows with the rules that each hits itself, those that flag it, and its label.
WITH tested AS (
    SELECT *,
        ['limit_change', 'close_to_limit', 'freq', 'limit', 'micro', 'card_copy', 'rounded', 'identical', 'geo',
            'value'] AS rules,
        list_where(rules, [
            last_limit <> 0 AND last_limit < card_limit AND 0.85e0 * card_limit < amount AND amount < card_limit,
            n_rows >= 3 AND avg_diffs < 1e0 / 3 * avg_time AND 0.95e0 * card_limit < amount AND amount < card_limit,
            n_rows >= 10,
            amount > card_limit,
            n_micro >= 3,
            max_diff > 3,
            n_rounded >= 3,
            n_same >= 3,
            avg_loc1 <> 0 AND avg_loc2 <> 0 AND (abs(location_1 - avg_loc1) > 2 OR abs(location_2 - avg_loc2) > 2),
            avg_amount > 0 AND amount > 5 * avg_amount
        ]) AS hits
    FROM measured_rows
), stuck AS (
    SELECT *, list_distinct(flatten(
        list(hits) OVER (PARTITION BY cut, seconds, card_id, window_start ORDER BY place)
    )) AS flags
    FROM tested
)
SELECT *, coalesce(list_filter(rules, lambda rule: rule IN flags)[1] || '_anomaly_flag', 'none') AS anomaly_name,
    CASE len(flags) WHEN 0 THEN 'N' ELSE 'Y' END AS anomaly
FROM stuck

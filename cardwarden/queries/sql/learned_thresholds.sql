WITH quality AS (
    SELECT rule_name, threshold, (card_id % 4 + 4) % 4 = 1 AS held_out,
        2 * count(*) FILTER (flagged AND is_fraud) / nullif(count(*) FILTER (flagged) + count(*) FILTER (is_fraud), 0)
            AS f1
    FROM threshold_trials JOIN outcomes USING (seq)
    WHERE rule_name IN ('value', 'geo', 'freq') AND threshold >= 2
    GROUP BY rule_name, threshold, held_out
), trials AS (
    SELECT rule_name, threshold, coalesce(max(f1) FILTER (NOT held_out), 0) AS train_f1,
        coalesce(max(f1) FILTER (held_out), 0) AS test_f1
    FROM quality
    GROUP BY rule_name, threshold
)
SELECT *, max(test_f1) FILTER (threshold = CASE rule_name WHEN 'value' THEN 5 WHEN 'geo' THEN 2 ELSE 10 END)
    OVER (PARTITION BY rule_name) AS default_test_f1
FROM trials
QUALIFY row_number() OVER (PARTITION BY rule_name ORDER BY train_f1 DESC, threshold DESC) = 1

WITH tested AS (
    SELECT seq, card_id, anomaly_name, regexp_extract(anomaly_name, '^(.*)_anomaly_flag$', 1) AS rule,
        CASE rule
            WHEN 'close_to_limit' THEN avg_diffs < 1e0 / 3 * avg_time
            WHEN 'freq' THEN no_trx >= 10
            WHEN 'micro' THEN len(list_filter(amounts_window, lambda other: other <= 1)) >= 3
            WHEN 'card_copy' THEN max_diff > 3
            WHEN 'rounded' THEN len(list_filter(amounts_window, lambda other: other % 100 = 0)) >= 3
            WHEN 'limit_change' THEN last_limit <> 0 AND last_limit < 2147483647
            WHEN 'identical' THEN len(list_filter(
                amounts_window, lambda one: len(list_filter(amounts_window, lambda other: other = one)) >= 3)) > 0
            WHEN 'geo' THEN avg_loc1 <> 0 AND avg_loc2 <> 0
            WHEN 'value' THEN avg_amount > 0
            ELSE true
        END AS window_fits,
        CASE rule
            WHEN 'limit_change' THEN last_limit <> 0 AND last_limit < card_limit
                AND 0.85e0 * card_limit < amount AND amount < card_limit
            WHEN 'close_to_limit' THEN 0.95e0 * card_limit < amount AND amount < card_limit
            WHEN 'limit' THEN amount > card_limit
            WHEN 'identical' THEN len(list_filter(amounts_window, lambda other: other = amount)) >= 3
            WHEN 'geo' THEN avg_loc1 <> 0 AND avg_loc2 <> 0
                AND greatest(abs(location_1 - avg_loc1), abs(location_2 - avg_loc2)) > 2
            WHEN 'value' THEN avg_amount > 0 AND amount > 5 * avg_amount
            ELSE true
        END AS row_fits
    FROM source_verdicts
    WHERE anomaly = 'Y'
)
SELECT seq, card_id, anomaly_name,
    CASE
        WHEN seq IN (SELECT seq FROM verdict_audit WHERE problem = 'missing_evidence') THEN 'unverifiable'
        WHEN NOT window_fits THEN 'contradicted'
        WHEN NOT row_fits THEN 'inherited'
        ELSE 'confirmed'
    END AS grounds
FROM tested
WHERE seq NOT IN (SELECT seq FROM verdict_audit WHERE problem = 'unknown_label') AND anomaly_name <> 'none'

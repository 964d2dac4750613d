WITH compared AS (
    SELECT seq, anomaly_name, anomaly,
        CASE anomaly_name
            WHEN 'none' THEN ['avg_amount', 'last_limit']
            WHEN 'limit_change_anomaly_flag' THEN ['avg_amount', 'last_limit']
            WHEN 'close_to_limit_anomaly_flag' THEN ['avg_amount', 'avg_time', 'avg_diffs']
            WHEN 'freq_anomaly_flag' THEN ['avg_amount', 'no_trx']
            WHEN 'limit_anomaly_flag' THEN ['avg_amount']
            WHEN 'micro_anomaly_flag' THEN ['avg_amount', 'amounts_window']
            WHEN 'card_copy_anomaly_flag' THEN ['avg_amount', 'max_diff']
            WHEN 'rounded_anomaly_flag' THEN ['avg_amount', 'amounts_window']
            WHEN 'identical_anomaly_flag' THEN ['avg_amount', 'amounts_window', 'count']
            WHEN 'geo_anomaly_flag' THEN ['avg_loc1', 'avg_loc2']
            WHEN 'value_anomaly_flag' THEN ['avg_amount']
        END AS expected,
        list_where(
            ['avg_amount', 'last_limit', 'avg_time', 'avg_diffs', 'no_trx', 'amounts_window', 'count', 'max_diff',
                'avg_loc1', 'avg_loc2'],
            [avg_amount IS NOT NULL, last_limit IS NOT NULL, avg_time IS NOT NULL, avg_diffs IS NOT NULL,
                no_trx IS NOT NULL, amounts_window IS NOT NULL, count IS NOT NULL, max_diff IS NOT NULL,
                avg_loc1 IS NOT NULL, avg_loc2 IS NOT NULL]
        ) AS given
    FROM source_verdicts
)
SELECT seq, unnest(CASE WHEN expected IS NULL THEN ['unknown_label'] ELSE list_where(
    ['wrong_flag', 'missing_evidence', 'surplus_evidence'],
    [anomaly <> CASE anomaly_name WHEN 'none' THEN 'N' ELSE 'Y' END, NOT list_has_all(given, expected),
        NOT list_has_all(expected, given)]
) END) AS problem, anomaly_name
FROM compared

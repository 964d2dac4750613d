SELECT seq, card_id, anomaly_name AS default_name,
    coalesce(
        list_filter(rules, lambda rule: rule IN hits OR (rule = 'card_copy' AND max_fall > 3))[1] || '_anomaly_flag',
        'none'
    ) AS option_name
FROM snapshot_rows
WHERE default_name <> option_name

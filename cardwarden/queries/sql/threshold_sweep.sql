SELECT rule_name, threshold, count(*) FILTER (flagged) AS n_flagged, count(DISTINCT card_id) FILTER (flagged) AS n_cards
FROM threshold_trials
WHERE CASE
    WHEN rule_name = 'value' THEN threshold IN (3, 4, 5, 7, 10)
    WHEN rule_name IN ('geo', 'card_copy') THEN threshold IN (1, 2, 3, 5, 10)
    WHEN rule_name = 'freq' THEN threshold IN (5, 8, 10, 12, 20)
    ELSE threshold BETWEEN 2 AND 6 END
GROUP BY rule_name, threshold

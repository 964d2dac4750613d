WITH moved AS (
    SELECT card_id, avg_loc1 AS old_loc1, avg_loc2 AS old_loc2, streak_loc1 AS new_loc1, streak_loc2 AS new_loc2
    FROM locked_out_cards JOIN card_profile USING (card_id)
    WHERE new_loc1 IS NOT NULL AND new_loc2 IS NOT NULL
        AND (abs(new_loc1 - old_loc1) > 2 OR abs(new_loc2 - old_loc2) > 2)
), rescored AS (
    SELECT moved.*, anomaly = 'Y' AS was_alert,
        len(list_filter(flags, lambda rule: rule <> 'geo')) > 0 OR bool_or(
            new_loc1 <> 0 AND new_loc2 <> 0 AND (abs(location_1 - new_loc1) > 2 OR abs(location_2 - new_loc2) > 2)
        ) OVER (PARTITION BY card_id, window_start ORDER BY seq) AS is_alert
    FROM moved JOIN snapshot_rows USING (card_id)
)
SELECT card_id, old_loc1, old_loc2, new_loc1, new_loc2, count(*) AS n_rows,
    count(*) FILTER (was_alert) AS n_alerts_before, count(*) FILTER (is_alert) AS n_alerts_after
FROM rescored
GROUP BY ALL

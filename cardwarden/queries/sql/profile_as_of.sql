SELECT days.card_id, days.event_day, count(past.card_id) AS n_normal,
    coalesce(avg(amount), 0) AS avg_amount,
    coalesce(avg(location_1), 0) AS avg_loc1,
    coalesce(avg(location_2), 0) AS avg_loc2,
    coalesce((max(transaction_time) - min(transaction_time)) / nullif(n_normal - 1, 0), 0) AS avg_time,
    coalesce(first(card_limit ORDER BY transaction_time DESC, card_limit DESC NULLS LAST), 0)::DOUBLE AS last_limit
FROM (SELECT DISTINCT card_id, event_day FROM dated_history WHERE event_day IS NOT NULL) days
LEFT JOIN dated_history past
    ON past.card_id = days.card_id AND past.event_day <= days.event_day AND past.anomaly_flag = 'N'
GROUP BY days.card_id, days.event_day

SELECT holder.user_id, count(DISTINCT card.card_id) AS n_cards, count(past.card_id) AS n_rows,
    count(*) FILTER (anomaly_flag = 'Y') AS n_alerts,
    count(DISTINCT past.card_id) FILTER (anomaly_flag = 'Y') AS n_alerted_cards,
    coalesce(sum(amount) FILTER (anomaly_flag = 'Y'), 0) AS alert_amount, n_alerts / nullif(n_rows, 0) AS alert_rate
FROM card_holders holder
LEFT JOIN cards card ON card.user_id = holder.user_id
LEFT JOIN transaction_history past ON past.card_id = card.card_id
GROUP BY holder.user_id

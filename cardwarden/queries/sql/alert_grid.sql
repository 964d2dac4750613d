WITH cells AS (
    SELECT floor(location_1)::INTEGER AS cell_1, floor(location_2)::INTEGER AS cell_2, count(*) AS n_rows,
        count(*) FILTER (anomaly_flag = 'Y') AS n_alerts,
        count(DISTINCT card_id) FILTER (anomaly_flag = 'Y') AS n_alerted_cards, n_alerts / n_rows AS alert_rate
    FROM placed_history
    GROUP BY cell_1, cell_2
)
SELECT *, alert_rate / nullif(sum(n_alerts) OVER () / sum(n_rows) OVER (), 0) AS lift
FROM cells

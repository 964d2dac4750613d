WITH RECURSIVE cells AS (
    SELECT floor(2 * location_1)::INTEGER AS cell_1, floor(2 * location_2)::INTEGER AS cell_2, count(*) AS n_alerts,
        list(DISTINCT card_id) AS visitors
    FROM placed_history
    WHERE anomaly_flag = 'Y'
    GROUP BY cell_1, cell_2
    HAVING len(visitors) >= 2
), reached AS (
    SELECT cell_1, cell_2, [cell_1, cell_2] AS origin FROM cells
    UNION
    SELECT cells.cell_1, cells.cell_2, origin
    FROM reached JOIN cells ON abs(cells.cell_1 - reached.cell_1) <= 1 AND abs(cells.cell_2 - reached.cell_2) <= 1
)
SELECT cell_1, cell_2, n_alerts, hotspot[1] AS hotspot_1, hotspot[2] AS hotspot_2,
    count(*) OVER (PARTITION BY hotspot) AS n_cells,
    list_unique(flatten(list(visitors) OVER (PARTITION BY hotspot)))::BIGINT AS n_cards
FROM cells JOIN (SELECT cell_1, cell_2, min(origin) AS hotspot FROM reached GROUP BY ALL) USING (cell_1, cell_2)

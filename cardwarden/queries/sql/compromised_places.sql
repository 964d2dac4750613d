WITH payments AS (
    SELECT *, min(arrived_at) FILTER (is_fraud) OVER (PARTITION BY card_id) AS defrauded_at
    FROM valid_transactions LEFT JOIN outcomes USING (seq)
), visits AS (
    SELECT location_1, location_2, card_id, defrauded_at, min(arrived_at) AS visited_at
    FROM payments
    WHERE NOT (location_1 = 0 AND location_2 = 0)
    GROUP BY ALL
)
SELECT location_1, location_2, count(*) AS n_cards,
    count(*) FILTER (visited_at < defrauded_at) AS n_victims,
    count(*) FILTER (defrauded_at IS NULL) AS n_at_risk,
    min(visited_at) FILTER (visited_at < defrauded_at) AS first_exposure_at,
    max(visited_at) FILTER (visited_at < defrauded_at) AS last_exposure_at,
    n_victims / n_cards AS victim_share
FROM visits
GROUP BY location_1, location_2
HAVING n_victims >= 2

WITH RECURSIVE priors AS (
    SELECT card_id, max((is_fraud IS TRUE)::INTEGER) AS prior
    FROM valid_transactions LEFT JOIN outcomes USING (seq)
    GROUP BY card_id
), links AS (
    SELECT card_id, [location_1, location_2] AS place
    FROM valid_transactions
    WHERE NOT (location_1 = 0 AND location_2 = 0)
    GROUP BY card_id, location_1, location_2
    QUALIFY count(*) OVER (PARTITION BY location_1, location_2) >= 2
), spread AS (
    SELECT 0 AS step, card_id, prior, 0::BIGINT AS n_places, prior::DOUBLE AS risk FROM priors
    UNION ALL
    SELECT step + 1, card_id, prior, count(place),
        CASE count(place) WHEN 0 THEN prior ELSE prior / 2 + avg(place_risk) / 2 END
    FROM (SELECT *, avg(risk) OVER (PARTITION BY place) AS place_risk FROM spread LEFT JOIN links USING (card_id))
    WHERE step < 10
    GROUP BY step, card_id, prior
)
SELECT card_id, prior, n_places, risk
FROM spread
WHERE step = 10

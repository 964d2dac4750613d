WITH RECURSIVE visits AS (
    SELECT DISTINCT card_id, location_1, location_2 FROM placed_history WHERE anomaly_flag = 'Y'
), links AS (
    SELECT own.card_id, other.card_id AS other_card, location_1, location_2
    FROM visits own JOIN visits other USING (location_1, location_2)
    WHERE own.card_id <> other.card_id
), reached AS (
    SELECT card_id, card_id AS origin FROM links GROUP BY card_id HAVING card_id < min(other_card)
    UNION
    SELECT other_card, origin FROM reached JOIN links USING (card_id)
)
SELECT card_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, n_shared_places
FROM (SELECT card_id, min(origin) AS ring_id FROM reached GROUP BY card_id)
JOIN (SELECT card_id, count(DISTINCT (location_1, location_2)) AS n_shared_places FROM links GROUP BY card_id)
    USING (card_id)

WITH placed AS (
    SELECT *, epoch_us(arrived_at) AS micros FROM valid_transactions WHERE NOT (location_1 = 0 AND location_2 = 0)
)
SELECT own.seq, own.user_id, own.card_id, other.seq AS other_seq, other.card_id AS other_card_id,
    greatest(abs(own.location_1 - other.location_1), abs(own.location_2 - other.location_2)) AS degrees_apart
FROM placed own
JOIN placed other ON other.user_id = own.user_id AND other.card_id <> own.card_id
    AND other.micros >= own.micros - 60000000 AND (other.micros, other.seq) < (own.micros, own.seq)
QUALIFY row_number() OVER (PARTITION BY own.seq ORDER BY other.micros DESC, other.seq DESC) = 1 AND degrees_apart > 3

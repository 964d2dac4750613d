WITH chosen AS (
    SELECT payment.* REPLACE (payment.card_limit::BIGINT AS card_limit), base_amount::DOUBLE AS base,
        (seq % 500 + 500) % 500 AS phase,
        CASE WHEN phase < 30 AND base IS NOT NULL AND row_number() OVER (PARTITION BY card_id ORDER BY seq) > 20
            THEN phase % 10 + 1 END AS kind_no
    FROM valid_transactions payment LEFT JOIN cards USING (card_id)
), copies AS (
    SELECT *, unnest(range(coalesce([1, 1, 1, 10, 4, 2, 5, 5, 5, 2][kind_no], 1)))::INTEGER AS copy_no,
        ['value', 'limit', 'geo', 'freq', 'close_to_limit', 'card_copy', 'micro', 'rounded', 'identical',
            'limit_change'][kind_no] AS kind
    FROM chosen
)
SELECT seq, copy_no, kind, arrived_at, card_id, user_id,
    CASE kind WHEN 'geo' THEN -location_1 ELSE location_1 END AS location_1,
    CASE kind WHEN 'geo' THEN -location_2 WHEN 'card_copy' THEN location_2 + 4 * copy_no ELSE location_2 END
        AS location_2,
    CASE kind
        WHEN 'value' THEN 10 * base
        WHEN 'limit' THEN card_limit + 1
        WHEN 'geo' THEN 150
        WHEN 'freq' THEN 1.5e0 * base
        WHEN 'close_to_limit' THEN card_limit - 1 - 0.01e0 * copy_no
        WHEN 'card_copy' THEN 2 * base
        WHEN 'micro' THEN 0.99e0 - 0.01e0 * copy_no
        WHEN 'rounded' THEN 300 + 100 * copy_no
        WHEN 'identical' THEN 250
        ELSE CASE copy_no WHEN 0 THEN amount ELSE 0.95e0 * (2 * card_limit) END
    END AS amount,
    CASE WHEN kind = 'limit_change' AND copy_no = 1 THEN 2 * card_limit ELSE card_limit END AS card_limit,
    transaction_time
FROM copies

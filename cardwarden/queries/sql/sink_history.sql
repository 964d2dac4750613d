SELECT card_id, user_id,
    location_1::VARCHAR::DECIMAL(10, 6) AS location_1,
    location_2::VARCHAR::DECIMAL(10, 6) AS location_2,
    amount::VARCHAR::DECIMAL(15, 2) AS amount,
    card_limit,
    transaction_time::VARCHAR::DECIMAL(17, 4) AS transaction_time,
    anomaly AS anomaly_flag
FROM source_verdicts
WHERE anomaly IN ('Y', 'N')

SELECT review_id, seq, card_id, amount, fraud_kind,
    (epoch_us(reviewed_at) - epoch_us(arrived_at)) // 1000000 AS delay_seconds
FROM fraud_reviews JOIN valid_transactions USING (seq)
WHERE is_fraud AND epoch_us(reviewed_at) - epoch_us(arrived_at) BETWEEN 0 AND 86400000000

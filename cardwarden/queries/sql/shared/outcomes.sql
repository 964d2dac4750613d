-- The latest review of each transaction that decides.
SELECT seq, is_fraud, fraud_kind, reviewed_at AS decided_at
FROM fraud_reviews
WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY reviewed_at DESC, review_id DESC) = 1

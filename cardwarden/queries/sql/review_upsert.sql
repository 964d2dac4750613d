SELECT seq, card_id, is_fraud, fraud_kind, decided_at, n_reviews
FROM (SELECT seq, count(*) AS n_reviews FROM fraud_reviews GROUP BY seq)
LEFT JOIN outcomes USING (seq)
LEFT JOIN card_transactions USING (seq)

WITH training AS (
    SELECT card_id, amount, ln(amount::DOUBLE) AS size
    FROM transaction_history
    WHERE anomaly_flag = 'N' AND amount > 0
), own AS (
    SELECT card_id, avg(size) AS own_mu, stddev_samp(size) AS own_sigma
    FROM training
    GROUP BY card_id
    HAVING count(*) >= 5 AND count(DISTINCT amount) >= 2
), pooled AS (
    SELECT avg(size) AS pooled_mu, stddev_samp(size) AS pooled_sigma FROM training HAVING count(DISTINCT amount) >= 2
)
SELECT seq, card_id, own_mu IS NOT NULL AS own_model, coalesce(own_mu, pooled_mu) AS mu,
    coalesce(own_sigma, pooled_sigma) AS sigma, (ln(amount) - mu) / sigma AS z_score,
    coalesce(z_score > 3, false) AS is_outlier
FROM valid_transactions LEFT JOIN own USING (card_id) LEFT JOIN pooled ON true
WHERE amount > 0

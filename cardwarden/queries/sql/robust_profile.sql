WITH RECURSIVE passes AS (
    SELECT card_id, 0 AS pass_no, list(amount) AS kept
    FROM transaction_history
    WHERE anomaly_flag = 'N' AND amount IS NOT NULL
    GROUP BY card_id
    UNION ALL
    SELECT card_id, pass_no + 1, list_filter(kept, lambda amount: amount * n <= 5 * total)
    FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total FROM passes)
    WHERE total > 0 AND list_max(kept) * n > 5 * total
)
SELECT card_id, max(len(kept)) AS n_rows, min(len(kept)) AS n_kept, max(pass_no) AS n_rounds,
    arg_min(list_avg(kept), pass_no) AS avg_amount, arg_max(list_avg(kept), pass_no) AS robust_amount
FROM passes
GROUP BY card_id

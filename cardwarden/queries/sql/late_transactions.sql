SELECT seq, card_id,
    max(transaction_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms,
    watermark_ms - transaction_time AS behind_ms
FROM valid_transactions
QUALIFY transaction_time < watermark_ms

-- Every archived transaction with its first fault, if it has one.
SELECT *, list_filter([
    {field: 'card_id', reason: CASE WHEN card_id IS NULL THEN 'missing' END},
    {field: 'user_id', reason: CASE WHEN user_id IS NULL THEN 'missing' END},
    {field: 'location_1', reason: CASE
        WHEN location_1 IS NULL THEN 'missing'
        WHEN NOT isfinite(location_1) THEN 'not_finite'
        WHEN try_cast(location_1::VARCHAR AS DECIMAL(10, 6)) IS NULL THEN 'too_large' END},
    {field: 'location_2', reason: CASE
        WHEN location_2 IS NULL THEN 'missing'
        WHEN NOT isfinite(location_2) THEN 'not_finite'
        WHEN try_cast(location_2::VARCHAR AS DECIMAL(10, 6)) IS NULL THEN 'too_large' END},
    {field: 'amount', reason: CASE
        WHEN amount IS NULL THEN 'missing'
        WHEN NOT isfinite(amount) THEN 'not_finite'
        WHEN try_cast(amount::VARCHAR AS DECIMAL(15, 2)) IS NULL THEN 'too_large' END},
    {field: 'card_limit', reason: CASE WHEN card_limit IS NULL THEN 'missing' END},
    {field: 'transaction_time', reason: CASE
        WHEN transaction_time IS NULL THEN 'missing'
        WHEN NOT isfinite(transaction_time) THEN 'not_finite'
        WHEN try_cast(transaction_time::VARCHAR AS DECIMAL(17, 4)) IS NULL THEN 'too_large' END}
], lambda finding: finding.reason IS NOT NULL)[1] AS fault
FROM card_transactions

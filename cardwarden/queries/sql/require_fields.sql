SELECT seq, fault IS NULL AS is_valid, fault.field AS field, fault.reason AS reason
FROM checked_transactions

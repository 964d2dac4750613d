SELECT * FROM transaction_history
UNION ALL
(SELECT * FROM sink_history EXCEPT ALL SELECT * FROM transaction_history)

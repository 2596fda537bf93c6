-- uses: ledger_copies
WITH counts AS (
    SELECT (SELECT count(*) FROM ledger) - count(*) AS duplicate_rows,
           count(*) FILTER (amount <= 0) AS non_positive_amount,
           count(*) FILTER (oldbalanceorg < 0) AS negative_origin_balance,
           count(*) FILTER (oldbalancedest < 0) AS negative_dest_balance,
           count(*) FILTER (amount > 10000000) AS extreme_amount
    FROM ledger_copies
    WHERE txn_id = kept_txn_id
)
SELECT check_name, violations, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(*)))

-- uses: raw_ledger
-- Every row with the lowest txn_id among the rows equal to it.
SELECT *, min(txn_id) OVER (
    PARTITION BY step, txn_type, amount, nameorig, oldbalanceorg, newbalanceorig,
                 namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud
) AS kept_txn_id
FROM raw_ledger

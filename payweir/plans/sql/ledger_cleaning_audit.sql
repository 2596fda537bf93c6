-- uses: ledger_copies
WITH fates AS (
    SELECT CASE WHEN txn_id <> kept_txn_id THEN 1
                WHEN amount IS NULL THEN 2
                WHEN amount <= 0 THEN 3
                ELSE 4 END AS removed_by
    FROM ledger_copies
)
SELECT rule_no, rule,
       (SELECT count(*) FROM fates WHERE removed_by = rule_no) AS rows_removed,
       (SELECT count(*) FROM fates WHERE removed_by > rule_no) AS rows_left
FROM (VALUES (1, 'repeated_row'), (2, 'missing_amount'), (3, 'non_positive_amount'))
     rules(rule_no, rule)

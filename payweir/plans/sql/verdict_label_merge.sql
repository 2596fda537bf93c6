-- uses: ledger_clean
WITH winners AS (
    SELECT kept_txn_id AS txn_id, verdict_id, verdict
    FROM case_verdicts JOIN ledger_copies USING (txn_id)
    WHERE verdict IN ('FRAUD', 'LEGIT')
    QUALIFY row_number() OVER (
        PARTITION BY kept_txn_id ORDER BY decided_at DESC NULLS LAST, verdict_id DESC
    ) = 1
)
SELECT txn_id, isfraud AS old_label,
       CASE verdict WHEN 'FRAUD' THEN 1 WHEN 'LEGIT' THEN 0 ELSE isfraud END AS new_label,
       verdict_id, old_label <> new_label AS label_changed
FROM ledger_clean LEFT JOIN winners USING (txn_id)

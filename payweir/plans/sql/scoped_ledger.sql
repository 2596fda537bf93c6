-- uses: ledger_clean
SELECT * EXCLUDE (in_scope) FROM ledger_clean WHERE in_scope

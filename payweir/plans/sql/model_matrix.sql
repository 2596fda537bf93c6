-- uses: model_features, split_ledger
SELECT txn_id, split_name, isfraud, coalesce(COLUMNS(* EXCLUDE (txn_id, split_name, isfraud)), 0)
FROM model_features JOIN (SELECT txn_id, split_name FROM split_ledger) USING (txn_id)

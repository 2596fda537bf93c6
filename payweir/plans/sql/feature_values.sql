-- uses: model_features
-- One row per payment and non-null model feature.
SELECT * FROM model_features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (txn_id, isfraud))))

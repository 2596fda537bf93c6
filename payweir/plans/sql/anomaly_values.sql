-- uses: model_matrix
-- One row per payment and feature that the statistical detectors read.
SELECT txn_id, split_name, isfraud, feature, x
FROM model_matrix UNPIVOT (x FOR feature IN (
    log_amount, balance_drain_ratio, origin_balance_error, dest_balance_error, amount_z_score
))

-- uses: model_matrix
WITH paired AS (
    SELECT txn_id, split_name, {
        'x': COLUMNS(* EXCLUDE (txn_id, split_name, isfraud)),
        'q': quantile_cont(COLUMNS(* EXCLUDE (txn_id, split_name, isfraud)), [0.25, 0.5, 0.75])
             FILTER (split_name = 'train') OVER ()
    }
    FROM model_matrix
)
SELECT txn_id, split_name,
       [(v.x - v.q[2]) / if(v.q[3] = v.q[1], 1, v.q[3] - v.q[1])
        FOR v IN [COLUMNS(* EXCLUDE (txn_id, split_name))]][1]
FROM paired

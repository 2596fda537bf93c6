-- Every CSV line with its outcome, and its typed fields.
WITH records AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r$', '') AS record FROM ledger_lines
), split AS (
    SELECT *,
           regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN raw] AS f,
           [x = '' OR x = 'NaN' OR (
                regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
            ) FOR x IN [f[3], f[5], f[6], f[8], f[9]]] AS money_ok
    FROM records
)
SELECT line_id, file_name,
       CASE WHEN record = '' OR split_part(record, ',', 1) IN ('step', '"step"') THEN 'skipped'
            WHEN len(f) = 11
                 AND array_to_string(raw, ',') = record
                 AND (f[1] = '' OR regexp_full_match(f[1], '[+-]?\d+')
                                   AND try_cast(f[1] AS INT) IS NOT NULL)
                 AND list_bool_and(money_ok)
                 AND f[10] IN ('0', '1') AND f[11] IN ('0', '1') THEN 'accepted'
            ELSE 'rejected' END AS outcome,
       try_cast(f[1] AS INT) AS step,
       nullif(f[2], '') AS txn_type,
       nullif(try_cast(f[3] AS DOUBLE), 'NaN') AS amount,
       nullif(f[4], '') AS nameorig,
       nullif(try_cast(f[5] AS DOUBLE), 'NaN') AS oldbalanceorg,
       nullif(try_cast(f[6] AS DOUBLE), 'NaN') AS newbalanceorig,
       nullif(f[7], '') AS namedest,
       nullif(try_cast(f[8] AS DOUBLE), 'NaN') AS oldbalancedest,
       nullif(try_cast(f[9] AS DOUBLE), 'NaN') AS newbalancedest,
       try_cast(f[10] AS INT) AS isfraud,
       try_cast(f[11] AS INT) AS isflaggedfraud
FROM split

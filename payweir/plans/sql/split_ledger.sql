-- uses: scoped_ledger
SELECT *,
       if(row_number() OVER (ORDER BY step NULLS LAST, txn_id) <= 4 * count(*) OVER () // 5,
          'train', 'test') AS split_name
FROM scoped_ledger

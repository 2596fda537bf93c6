-- uses: split_ledger
SELECT * FROM split_ledger WHERE split_name = 'train'

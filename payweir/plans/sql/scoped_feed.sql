-- uses: feed_payments
SELECT *, hour(utc)::INT AS step FROM feed_payments WHERE txn_type IN ('TRANSFER', 'CASH_OUT')

-- uses: feed_payments
WITH usable AS (
    SELECT DISTINCT * FROM status_updates WHERE changed_at IS NOT NULL AND pay_status IS NOT NULL
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY payment_id) AS n
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT payment_id, ts, amount, p.pay_status AS first_status,
       coalesce(latest.pay_status, p.pay_status) AS current_status,
       coalesce(changed_at, ts) AS status_at,
       coalesce(n, 0) AS update_count
FROM feed_payments p LEFT JOIN latest USING (payment_id)

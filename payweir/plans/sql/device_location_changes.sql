-- uses: feed_payments
WITH known AS (
    SELECT payment_id, nameorig, ts,
           nullif(lower(trim(device_info, ' ')), '') AS device,
           nullif(lower(trim(place, ' ')), '') AS town
    FROM feed_payments
    WHERE nameorig IS NOT NULL
)
SELECT payment_id, nameorig, ts,
       coalesce(device <> lag(device IGNORE NULLS) OVER sender, false) AS device_changed,
       coalesce(town <> lag(town IGNORE NULLS) OVER sender, false) AS place_changed,
       device IS NOT NULL AND town IS NOT NULL AND row_number() OVER pair = 1 AS is_new_pair
FROM known
WINDOW sender AS (PARTITION BY nameorig ORDER BY ts, payment_id),
       pair AS (PARTITION BY nameorig, device, town ORDER BY ts, payment_id)

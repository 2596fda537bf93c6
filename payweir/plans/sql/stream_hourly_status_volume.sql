-- uses: feed_payments
SELECT hour_of_day,
       count(*) FILTER (pay_status = 'SUCCESS') AS success_count,
       count(*) FILTER (pay_status = 'FAILED') AS failed_count,
       count(*) FILTER (pay_status = 'PENDING') AS pending_count,
       count(payment_id) - success_count - failed_count - pending_count AS other_count
FROM (SELECT range::INT AS hour_of_day FROM range(24))
LEFT JOIN feed_payments ON hour(utc) = hour_of_day
GROUP BY hour_of_day

-- uses: scored_feed, stream_velocity_check
WITH points AS (
    SELECT utc::DATE AS event_date, risk_score,
           if(abs(amount_z_score) > 3, 6, 0) + 3 * is_round_amount + 5 * is_very_large AS by_amount,
           7 * zero_dest_before + 8 * is_high_freq_dest AS by_network,
           5 * is_off_hours AS by_time,
           rule_points - by_amount - by_network - by_time AS by_balance,
           payment_id IN (SELECT payment_id FROM stream_velocity_check) AS is_too_fast
    FROM scored_feed
)
SELECT event_date, count(*) AS payment_count, avg(risk_score) AS mean_risk,
       100 * avg(by_balance) / 81 AS balance_signal,
       100 * avg(is_too_fast::INT) AS velocity_signal,
       100 * avg(by_amount) / 14 AS amount_signal,
       100 * avg(by_network) / 15 AS network_signal,
       100 * avg(by_time) / 5 AS time_signal
FROM points
GROUP BY event_date

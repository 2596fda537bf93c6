-- uses: bank_probes
SELECT 'timeout_burst' AS alert_type, 'Warning' AS severity, bank_id::VARCHAR AS entity,
       time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(10 * slides) AS alert_ts,
       count(*)::DOUBLE AS alert_value
FROM bank_probes, generate_series(1, 6) ends(slides)
WHERE timed_out
GROUP BY entity, alert_ts
HAVING alert_value >= 3

-- uses: bank_probes
SELECT 'latency_breach' AS alert_type, 'Warning' AS severity, bank_id::VARCHAR AS entity,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS alert_ts,
       avg(latency_ms) AS alert_value
FROM bank_probes
GROUP BY entity, alert_ts
HAVING alert_value > 150

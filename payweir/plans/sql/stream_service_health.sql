SELECT kind, component, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       count(*) AS probe_count, avg(latency_ms) AS mean_latency_ms,
       CASE WHEN kind = 'service' AND mean_latency_ms < 40 THEN 'Healthy'
            WHEN kind = 'service' AND mean_latency_ms < 80 THEN 'Degraded'
            WHEN kind = 'service' THEN 'Down'
            WHEN mean_latency_ms < 30 THEN 'green'
            WHEN mean_latency_ms < 80 THEN 'amber'
            ELSE 'red' END AS health
FROM (SELECT DISTINCT * FROM probes)
WHERE kind IN ('service', 'node')
  AND ts IS NOT NULL AND component IS NOT NULL AND latency_ms IS NOT NULL
GROUP BY kind, component, window_start

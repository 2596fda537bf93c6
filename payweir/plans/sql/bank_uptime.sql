SELECT bank_id, bank_name, count(ok) AS probe_count, count(*) FILTER (ok) AS ok_count,
       100 * ok_count / nullif(probe_count, 0) AS uptime_pct,
       CASE WHEN uptime_pct >= 99.9 THEN 'green'
            WHEN uptime_pct >= 99.5 THEN 'amber'
            WHEN uptime_pct >= 0 THEN 'red' END AS uptime_band
FROM banks LEFT JOIN (SELECT DISTINCT * FROM probes WHERE kind = 'bank') USING (bank_id)
GROUP BY bank_id, bank_name

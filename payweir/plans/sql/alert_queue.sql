-- uses: all_alerts
WITH queue AS (
    SELECT row_number() OVER (ORDER BY alert_ts DESC, alert_type, entity)::INT AS queue_no, *
    FROM all_alerts
)
SELECT *, queue_no <= 7 AS is_shown,
       if(EXISTS (SELECT * FROM queue WHERE queue_no <= 4 AND severity = 'Critical'),
          'critical', 'operational') AS system_status
FROM queue
WHERE queue_no <= 20

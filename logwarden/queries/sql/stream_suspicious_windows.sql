SELECT source_ip, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS suspicious_events,
    CASE WHEN count(*) > 100 THEN 'CRITICAL' ELSE 'HIGH' END AS risk_level
FROM (
    SELECT source_ip,
        time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM on_time_syslog
    WHERE is_suspicious AND source_ip IS NOT NULL
)
GROUP BY source_ip, window_start
HAVING count(*) > 20

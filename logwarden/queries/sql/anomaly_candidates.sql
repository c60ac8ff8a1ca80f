SELECT source_ip, log_source, attack_type, count(*) AS total_events,
    count(*) FILTER (is_suspicious) AS suspicious_events,
    ((20000 * suspicious_events + total_events) // nullif(2 * total_events, 0)) / 100 AS suspicion_rate,
    CASE WHEN total_events > 100 THEN 'CRITICAL' WHEN total_events > 20 THEN 'HIGH'
         WHEN total_events > 5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM staged_syslog
WHERE source_ip IS NOT NULL
GROUP BY source_ip, log_source, attack_type

SELECT date_trunc('hour', event_time) AS hour_start, log_source, attack_type,
    count(*) AS total_events, count(*) FILTER (is_suspicious) AS suspicious_events,
    count(DISTINCT source_ip) AS source_count, count(DISTINCT host) AS host_count
FROM syslog_events
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3

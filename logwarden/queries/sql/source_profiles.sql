SELECT source_ip, count(*) FILTER (log_source = 'SSH') AS ssh_events,
    count(*) FILTER (log_source = 'Linux') AS linux_events,
    count(*) FILTER (is_suspicious) AS suspicious_events,
    count(DISTINCT log_source) FILTER (is_suspicious) = 2 AS suspicious_in_both,
    count(DISTINCT host) AS host_count, list_sort(list(DISTINCT attack_type)) AS attack_types,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(DISTINCT event_time::DATE) AS active_days
FROM syslog_events
WHERE source_ip IS NOT NULL
GROUP BY source_ip

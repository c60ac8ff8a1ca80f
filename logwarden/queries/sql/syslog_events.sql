SELECT log_source, line_id, sender_ip, received_at, event_time, lower(hostname) AS host, process,
    pid, message, log_level, is_suspicious, source_ip, attack_type
FROM staged_syslog LEFT JOIN syslog_times USING (log_source, line_id)

SELECT line_id, timestamp_raw, hostname, process, pid, message, log_level, is_suspicious,
    source_ip, log_source
FROM staged_syslog
WHERE log_source = 'Linux'

SELECT a.log_source, a.line_id, a.attack_type, e.source_ip AS attributed_ip,
    e.line_id AS evidence_line_id
FROM syslog_events a
LEFT JOIN syslog_events e
    ON e.source_ip IS NOT NULL AND e.log_source = a.log_source AND e.host = a.host AND e.pid = a.pid
    AND abs(date_diff('second', a.event_time, e.event_time)) <= 60
WHERE a.is_suspicious AND a.source_ip IS NULL
QUALIFY row_number() OVER (
    PARTITION BY a.log_source, a.line_id
    ORDER BY abs(date_diff('second', a.event_time, e.event_time)), e.line_id) = 1

SELECT l.line_id AS login_line_id, e.line_id AS linux_line_id, l.client, l.account, l.host,
    e.attack_type, date_diff('second', e.event_time, l.event_time) AS seconds_before
FROM successful_logins l
JOIN on_time_syslog e ON e.source_ip = l.client AND e.log_source = 'Linux' AND e.is_suspicious
WHERE seconds_before BETWEEN 0 AND 3600
    AND l.line_id IN (SELECT line_id FROM on_time_syslog WHERE log_source = 'SSH')

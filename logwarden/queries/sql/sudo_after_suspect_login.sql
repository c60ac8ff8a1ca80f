SELECT l.line_id AS login_line_id, c.line_id AS sudo_line_id, l.host, l.account, l.client, c.message,
    date_diff('second', l.event_time, c.event_time) AS seconds_after
FROM logins_after_failures l
JOIN syslog_events c ON c.host = l.host AND starts_with(c.message, l.account || ' ')
WHERE c.log_source = 'Linux' AND c.process = 'sudo' AND seconds_after BETWEEN 0 AND 3600

-- The syslog events that arrived within an hour of their stamp, either way.
SELECT * FROM syslog_events
WHERE event_time BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR

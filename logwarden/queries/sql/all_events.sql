-- The parsed lines of all three logs with their times.
SELECT log_source, line_id, received_at, event_time FROM syslog_events
UNION ALL
SELECT 'HDFS', line_id, received_at, event_time FROM hdfs_events

-- The suspicious events that name an address.
SELECT *, event_time::DATE AS event_date FROM syslog_events WHERE is_suspicious AND source_ip IS NOT NULL

SELECT *
FROM (
    SELECT host, event_time AS silent_from,
        lead(event_time) OVER (PARTITION BY host ORDER BY event_time) AS silent_until,
        date_diff('second', event_time, coalesce(
            lead(event_time) OVER (PARTITION BY host ORDER BY event_time), max(event_time) OVER ()
        )) AS silence_seconds
    FROM (SELECT DISTINCT host, event_time FROM syslog_events WHERE event_time IS NOT NULL)
)
WHERE silence_seconds > 21600

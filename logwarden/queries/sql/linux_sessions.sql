SELECT host, process, pid, account, event_time AS opened_at, closed_at,
    date_diff('second', event_time, closed_at) AS duration_seconds
FROM (
    SELECT *, lead(CASE WHEN NOT opens THEN event_time END) OVER (
        PARTITION BY host, process, pid, account ORDER BY event_time, opens DESC) AS closed_at
    FROM (
        SELECT DISTINCT host, process, pid, event_time, starts_with(message, 'session opened') AS opens,
            regexp_extract(message, '^session (opened|closed) for user ([^\s\v]+)', 2) AS account
        FROM syslog_events
        WHERE log_source = 'Linux' AND pid IS NOT NULL AND event_time IS NOT NULL
    )
    WHERE account <> ''
)
WHERE opens

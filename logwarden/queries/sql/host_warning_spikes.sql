WITH counts AS (
    SELECT host, date_trunc('hour', event_time) AS hour_start, process, count(*) AS n
    FROM syslog_events
    WHERE log_source = 'Linux' AND log_level = 'WARNING' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT host, hour_start, sum(n)::BIGINT AS warnings,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM counts p
         WHERE p.host = c.host AND date_diff('hour', p.hour_start, c.hour_start) BETWEEN 1 AND 24)
            AS previous_warnings,
        first(process ORDER BY n DESC, process) AS top_process
    FROM counts c
    GROUP BY host, hour_start
)
WHERE warnings > 20 AND 24 * warnings > 5 * previous_warnings

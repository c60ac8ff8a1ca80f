SELECT host, fault, count(*) AS line_count, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (
    SELECT event_time, lower(f.host) AS host,
        CASE WHEN f.message ILIKE '%panic%' THEN 'PANIC'
             WHEN f.message ILIKE '%out of memory%' THEN 'OUT_OF_MEMORY'
             WHEN f.message ILIKE '%i/o error%' THEN 'IO_ERROR'
             WHEN f.message ILIKE '%segfault%' THEN 'SEGFAULT' END AS fault
    FROM (
        SELECT *, regexp_extract(
            line, '^\w{3}[\s\v]+\d+[\s\v]+[\d:]+[\s\v]+([^\s\v]+)[\s\v]+kernel:[\s\v]+(.+)$',
            ['host', 'message']) AS f
        FROM landed_lines LEFT JOIN syslog_times USING (log_source, line_id)
        WHERE log_source = 'Linux'
    )
)
WHERE fault IS NOT NULL
GROUP BY host, fault

SELECT sender_ip, sum(n)::BIGINT AS dated_lines,
    first(minutes ORDER BY n DESC, abs(minutes), minutes) AS minutes_ahead,
    ((20000 * max(n) + dated_lines) // (2 * dated_lines)) / 100 AS agreeing_pct
FROM (
    SELECT sender_ip, count(*) AS n,
        floor((date_diff('second', date_trunc('second', l.received_at), event_time) + 30) / 60)::BIGINT
            AS minutes
    FROM landed_lines l JOIN all_events USING (log_source, line_id)
    WHERE sender_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY sender_ip

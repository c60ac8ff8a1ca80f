SELECT l.log_source, sender_ip, count(*) AS lines_read, count(e.line_id) AS lines_parsed,
    ((20000 * lines_parsed + lines_read) // nullif(2 * lines_read, 0)) / 100 AS parse_rate,
    count(raw_line) - count(DISTINCT raw_line) AS repeated_lines,
    count(e.line_id) - count(event_time) AS undated_lines,
    count(*) FILTER (e.received_at > event_time + INTERVAL 1 HOUR) AS late_lines
FROM landed_lines l LEFT JOIN all_events e ON e.log_source = l.log_source AND e.line_id = l.line_id
GROUP BY l.log_source, sender_ip

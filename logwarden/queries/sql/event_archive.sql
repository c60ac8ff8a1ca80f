SELECT log_source, event_time::DATE AS event_date, count(*) AS row_count,
    count(*) FILTER (received_at::DATE > event_time::DATE) AS late_rows,
    count(*) FILTER (received_at::DATE = (SELECT max(received_at)::DATE FROM landed_lines))
        AS last_load_rows
FROM all_events
GROUP BY 1, 2

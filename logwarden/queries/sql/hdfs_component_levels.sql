SELECT event_time::DATE AS event_date, component, count(*) AS total_events,
    count(*) FILTER (log_level = 'WARN') AS warn_events,
    count(*) FILTER (log_level = 'ERROR') AS error_events,
    count(*) FILTER (log_level = 'FATAL') AS fatal_events,
    ((20000 * error_events + total_events) // nullif(2 * total_events, 0)) / 100 AS error_rate,
    count(DISTINCT block_id) FILTER (log_level = 'ERROR') AS error_blocks
FROM hdfs_events
GROUP BY 1, 2

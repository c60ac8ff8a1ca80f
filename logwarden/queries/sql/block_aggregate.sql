SELECT block_id, count(*) AS total_events, bool_or(is_anomaly)::INTEGER AS is_truly_anomaly,
    count(*) FILTER (is_anomaly) AS anomaly_events,
    count(*) FILTER (log_level = 'ERROR') AS error_events,
    ((20000 * anomaly_events + total_events) // nullif(2 * total_events, 0)) / 100 AS anomaly_rate
FROM hdfs_ingest
WHERE block_id IS NOT NULL
GROUP BY block_id

SELECT template, count(*) AS line_count, count(DISTINCT block_id) AS block_count,
    count(DISTINCT block_id) FILTER (is_anomaly) AS anomalous_blocks,
    ((20000 * anomalous_blocks + block_count) // nullif(2 * block_count, 0)) / 100 AS anomalous_pct,
    min(event_time) AS first_seen
FROM hdfs_events LEFT JOIN block_label_map USING (block_id)
GROUP BY template

SELECT *, CASE WHEN anomalous_pct IS NOT NULL
    THEN rank() OVER (ORDER BY anomalous_pct DESC NULLS LAST) END AS node_rank
FROM (
    SELECT sender_ip, count(*) AS total_events,
        count(*) FILTER (log_level IN ('WARN', 'ERROR', 'FATAL')) AS problem_events,
        count(DISTINCT block_id) AS block_count,
        count(DISTINCT block_id) FILTER (is_anomaly) AS anomalous_blocks,
        ((20000 * anomalous_blocks + block_count) // nullif(2 * block_count, 0)) / 100
            AS anomalous_pct
    FROM hdfs_events LEFT JOIN block_label_map USING (block_id)
    WHERE sender_ip IS NOT NULL
    GROUP BY sender_ip
)

-- The counts that blocks are clustered by when there are no labels.
SELECT block_id, count(*) FILTER (log_level IN ('WARN', 'ERROR', 'FATAL')) AS problem_events,
    count(*) AS total_events, count(DISTINCT sender_ip) AS sender_count,
    count(DISTINCT template) AS template_count
FROM hdfs_events
WHERE block_id IS NOT NULL
GROUP BY block_id

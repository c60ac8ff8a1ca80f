SELECT *, event_count * ln(
    (SELECT count(DISTINCT block_id) FROM hdfs_events) / count(*) OVER (PARTITION BY template)
) AS weight
FROM (
    SELECT block_id, template, count(*) AS event_count
    FROM hdfs_events
    WHERE block_id IS NOT NULL
    GROUP BY ALL
)

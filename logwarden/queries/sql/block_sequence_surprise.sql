WITH sequences AS (
    SELECT block_id, ['^'] || list('=' || template ORDER BY event_time, line_id) || ['$'] AS marks
    FROM hdfs_events
    WHERE block_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY block_id
), steps AS (
    SELECT block_id, unnest(marks[:-2]) AS a, unnest(marks[2:]) AS b FROM sequences
)
SELECT block_id, count(*) AS step_count, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM (
    SELECT block_id, ln(count(*) OVER (PARTITION BY a) / count(*) OVER (PARTITION BY a, b)) AS surprise
    FROM steps
)
GROUP BY block_id

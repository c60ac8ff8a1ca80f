SELECT block_id, allocated_at, count(DISTINCT sender_ip) FILTER (
    message LIKE 'Stored %' AND date_diff('second', allocated_at, event_time) BETWEEN 0 AND 600
) AS stored_nodes
FROM (
    SELECT *, min(event_time) FILTER (message LIKE 'Allocated %') OVER (PARTITION BY block_id)
        AS allocated_at
    FROM hdfs_events
    WHERE block_id IS NOT NULL
        AND event_time BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
)
WHERE allocated_at IS NOT NULL
GROUP BY block_id, allocated_at
HAVING stored_nodes < 3

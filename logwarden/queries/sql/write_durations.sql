-- The durations whose quantiles are estimated, in ascending order.
SELECT sender_ip, list_sort(list(seconds)) AS durations
FROM (
    SELECT sender_ip, date_diff('second', min(event_time) FILTER (message LIKE 'Receiving %'),
        min(event_time) FILTER (message LIKE 'Stored %')) AS seconds
    FROM hdfs_events
    WHERE sender_ip IS NOT NULL AND block_id IS NOT NULL
    GROUP BY sender_ip, block_id
)
WHERE seconds >= 0
GROUP BY sender_ip

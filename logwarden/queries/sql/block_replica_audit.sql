SELECT block_id,
    count(DISTINCT sender_ip) FILTER (message LIKE 'Receiving %') AS receiving_nodes,
    count(DISTINCT sender_ip) FILTER (message LIKE 'Stored %') AS stored_nodes,
    count(DISTINCT nullif(regexp_extract(message, ' size (\d+) ', 1), ''))
        FILTER (message LIKE 'Stored %') AS size_count,
    CASE WHEN stored_nodes = 0 THEN 'NOT_STORED' WHEN stored_nodes < 3 THEN 'UNDER_REPLICATED'
         WHEN size_count > 1 THEN 'SIZE_MISMATCH' ELSE 'OK' END AS status
FROM hdfs_events
WHERE block_id IS NOT NULL
GROUP BY block_id

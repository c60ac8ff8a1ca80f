-- The SSH and Linux lines, parsed or not, with the days since they arrived.
SELECT log_source, line_id, sender_ip, max(received_at::DATE) OVER () - received_at::DATE AS days_ago
FROM landed_lines
WHERE log_source <> 'HDFS'

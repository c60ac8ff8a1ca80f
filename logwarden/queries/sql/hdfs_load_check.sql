SELECT
    (SELECT count(*) FROM block_labels) AS label_rows,
    (SELECT count(*) FROM block_label_map WHERE is_anomaly) AS known_anomalies,
    (SELECT count(*) FROM hdfs_lines) AS lines_read,
    count(*) AS rows_stored,
    count(*) FILTER (is_anomaly) AS anomaly_rows,
    count(DISTINCT block_id) AS blocks
FROM hdfs_ingest

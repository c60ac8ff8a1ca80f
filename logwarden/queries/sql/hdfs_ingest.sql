SELECT line_id, date_raw, time_raw, thread, log_level, component, message, block_id, source_ip,
    CASE WHEN label_rows IS NULL THEN 'Normal' ELSE label END AS true_label,
    coalesce(is_anomaly, false) AS is_anomaly, 'HDFS' AS log_source
FROM parsed_hdfs LEFT JOIN block_label_map USING (block_id)

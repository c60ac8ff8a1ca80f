SELECT * EXCLUDE (earlier),
    CASE WHEN earlier = 0 THEN 'INSERTED' WHEN added_events > 0 THEN 'UPDATED'
         ELSE 'UNCHANGED' END AS merge_action,
    CASE WHEN earlier > 100 THEN 'CRITICAL' WHEN earlier > 20 THEN 'HIGH'
         WHEN earlier > 5 THEN 'MEDIUM' WHEN earlier > 0 THEN 'LOW' END AS previous_risk_level
FROM anomaly_candidates JOIN (
    SELECT source_ip, log_source, attack_type,
        count(*) FILTER (on_last_day) AS added_events, count(*) FILTER (NOT on_last_day) AS earlier
    FROM (
        SELECT *, received_at::DATE = (
            SELECT max(received_at)::DATE FROM landed_lines WHERE log_source <> 'HDFS'
        ) AS on_last_day
        FROM staged_syslog
    )
    GROUP BY source_ip, log_source, attack_type
) USING (source_ip, log_source, attack_type)

SELECT *
FROM anomaly_candidates JOIN (
    SELECT source_ip, log_source, attack_type, max(received_at) AS last_received_at
    FROM staged_syslog
    GROUP BY ALL
) USING (source_ip, log_source, attack_type)

SELECT *, row_number() OVER (
    ORDER BY suspicious_events DESC, source_ip, log_source, attack_type) AS list_position
FROM anomaly_candidates

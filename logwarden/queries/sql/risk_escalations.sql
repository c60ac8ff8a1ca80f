SELECT source_ip, log_source, attack_type,
    CASE n WHEN 6 THEN 'MEDIUM' WHEN 21 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level,
    line_id, received_at AS reached_at, first_received_at
FROM (
    SELECT *, row_number() OVER arrival AS n, min(received_at) OVER arrival AS first_received_at
    FROM staged_syslog
    WHERE source_ip IS NOT NULL
    WINDOW arrival AS (PARTITION BY source_ip, log_source, attack_type ORDER BY received_at, line_id)
)
WHERE n IN (6, 21, 101)

SELECT source_ip, log_source, attack_type,
    CASE WHEN min(total_events) OVER () = max(total_events) OVER () THEN 0
         ELSE (total_events - avg(total_events) OVER ()) / stddev_samp(total_events) OVER () END AS z_total,
    CASE WHEN min(suspicious_events) OVER () = max(suspicious_events) OVER () THEN 0
         ELSE (suspicious_events - avg(suspicious_events) OVER ()) / stddev_samp(suspicious_events) OVER () END
        AS z_suspicious,
    CASE WHEN min(suspicion_rate) OVER () = max(suspicion_rate) OVER () THEN 0
         ELSE (suspicion_rate - avg(suspicion_rate) OVER ()) / stddev_samp(suspicion_rate) OVER () END AS z_rate
FROM anomaly_candidates

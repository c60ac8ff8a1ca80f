SELECT block_id,
    CASE WHEN min(anomaly_rate) OVER () = max(anomaly_rate) OVER () THEN 0
         ELSE (anomaly_rate - avg(anomaly_rate) OVER ()) / stddev_samp(anomaly_rate) OVER () END AS z_rate,
    CASE WHEN min(anomaly_events) OVER () = max(anomaly_events) OVER () THEN 0
         ELSE (anomaly_events - avg(anomaly_events) OVER ()) / stddev_samp(anomaly_events) OVER () END
        AS z_anomaly,
    CASE WHEN min(total_events) OVER () = max(total_events) OVER () THEN 0
         ELSE (total_events - avg(total_events) OVER ()) / stddev_samp(total_events) OVER () END AS z_total
FROM block_aggregate

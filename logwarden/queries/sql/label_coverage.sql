SELECT
    CASE WHEN total_events IS NULL THEN 'NOT_IN_LOG' WHEN label_rows IS NULL THEN 'UNLISTED'
         WHEN label IN ('Anomaly', 'Normal') THEN upper(label) ELSE 'UNUSABLE' END AS coverage,
    count(*) AS block_count, coalesce(sum(total_events), 0)::BIGINT AS log_rows,
    count(*) FILTER (conflicting) AS conflicting_blocks
FROM block_aggregate FULL JOIN block_label_map USING (block_id)
GROUP BY 1

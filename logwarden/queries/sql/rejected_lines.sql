SELECT log_source, line_id, raw_line,
    CASE WHEN raw_line IS NULL THEN 'MISSING' WHEN line = '' THEN 'BLANK' ELSE 'NO_MATCH' END AS reason
FROM landed_lines ANTI JOIN all_events USING (log_source, line_id)

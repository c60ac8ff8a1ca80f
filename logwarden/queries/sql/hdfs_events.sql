SELECT line_id, sender_ip, received_at,
    CASE WHEN regexp_full_match(time_raw, '([01]\d|2[0-3])[0-5]\d[0-5]\d') THEN try_cast(
        regexp_replace(date_raw || time_raw, '(..)(..)(..)(..)(..)(..)', '20\1-\2-\3 \4:\5:\6')
        AS TIMESTAMP) END AS event_time,
    log_level, component, message, block_id, source_ip,
    regexp_replace(message, '[^\s\v]*[0-9/][^\s\v]*', '<*>', 'g') AS template
FROM parsed_hdfs

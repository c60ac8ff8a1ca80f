SELECT DISTINCT e.sender_ip, raw_line, event_time, source_ip, attack_type
FROM on_time_syslog e JOIN ssh_lines USING (line_id)
WHERE log_source = 'SSH'

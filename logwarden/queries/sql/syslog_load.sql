SELECT log_source, lines_read, rows_stored, suspicious_rows, lines_read - rows_stored AS lines_rejected
FROM (
    SELECT 'SSH' AS log_source, (SELECT count(*) FROM ssh_lines) AS lines_read,
        count(*) AS rows_stored, count(*) FILTER (is_suspicious) AS suspicious_rows
    FROM ssh_ingest
    UNION ALL
    SELECT 'Linux', (SELECT count(*) FROM linux_lines), count(*), count(*) FILTER (is_suspicious)
    FROM linux_ingest
)

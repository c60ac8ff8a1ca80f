-- All three logs, each line also trimmed of ASCII white space.
SELECT *, trim(raw_line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS line
FROM (
    SELECT 'SSH' AS log_source, * FROM ssh_lines
    UNION ALL SELECT 'Linux', * FROM linux_lines
    UNION ALL SELECT 'HDFS', * FROM hdfs_lines
)

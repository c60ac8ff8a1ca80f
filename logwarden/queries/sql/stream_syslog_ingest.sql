SELECT * FROM ssh_staging UNION ALL SELECT * FROM linux_staging

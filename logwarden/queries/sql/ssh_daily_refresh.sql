SELECT * FROM ssh_ingest

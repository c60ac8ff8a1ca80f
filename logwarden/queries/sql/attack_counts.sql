-- The exact numbers that the heavy-source sketch estimates.
SELECT source_ip, count(*) AS events FROM attack_events GROUP BY source_ip

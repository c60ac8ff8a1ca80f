WITH RECURSIVE rare AS (
    SELECT *
    FROM (SELECT DISTINCT client, account FROM failed_logins WHERE invalid_account)
    QUALIFY count(*) OVER (PARTITION BY account) BETWEEN 2 AND 20
), links AS (
    SELECT DISTINCT a.client, b.client AS partner FROM rare a JOIN rare b USING (account)
), reached AS (
    -- The lowest client of a campaign is also the lowest among its own partners.
    SELECT client, client AS seed FROM links GROUP BY client HAVING client = min(partner)
    UNION
    SELECT partner, seed FROM reached JOIN links USING (client) WHERE partner > seed
)
SELECT client, campaign_id, count(*) OVER (PARTITION BY campaign_id) AS campaign_size, rare_accounts
FROM (SELECT client, min(seed) AS campaign_id FROM reached GROUP BY client)
JOIN (SELECT client, count(*) AS rare_accounts FROM rare GROUP BY client) USING (client)

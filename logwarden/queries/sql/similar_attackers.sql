WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY client) AS accounts
    FROM (SELECT DISTINCT client, account FROM failed_logins)
    QUALIFY accounts > 5
)
SELECT a.client AS client_a, b.client AS client_b, count(*) AS shared_accounts,
    count(*) / (a.accounts + b.accounts - count(*)) AS similarity
FROM lists a JOIN lists b ON a.account = b.account AND a.client < b.client
GROUP BY a.client, b.client, a.accounts, b.accounts
HAVING 5 * count(*) >= 3 * (a.accounts + b.accounts - count(*))

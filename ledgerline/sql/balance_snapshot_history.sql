-- Published versions with row counts and distinct accounts.
SELECT CAST(version AS INTEGER) AS version, CAST(count(*) AS BIGINT) AS rowCount, CAST(count(DISTINCT accountId) AS BIGINT) AS accounts
FROM balance_history GROUP BY version ORDER BY version

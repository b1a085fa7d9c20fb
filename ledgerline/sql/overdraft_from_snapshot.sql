-- Deepest-balance overdraft report from the newest version of the published balance table.
WITH b AS (SELECT accountId, timezone('UTC', ts) AS ts, runningBalance AS rb FROM balance_history
  WHERE version = (SELECT max(version) FROM balance_history) AND accountId IS NOT NULL),
deep AS (SELECT accountId, rb AS depth, ts AS at FROM (
  SELECT *, row_number() OVER (PARTITION BY accountId ORDER BY rb, ts ASC NULLS FIRST) AS r FROM b WHERE rb < 0) WHERE r = 1),
lp AS (SELECT d.accountId, max(b.ts) AS lastPositiveAt FROM deep d JOIN b ON b.accountId = d.accountId
  WHERE b.rb >= 0 AND b.ts < d.at GROUP BY 1),
lat AS (SELECT accountId, rb AS latestBalance FROM (
  SELECT *, row_number() OVER (PARTITION BY accountId ORDER BY ts DESC, rb ASC NULLS LAST) AS r FROM b WHERE ts IS NOT NULL) WHERE r = 1)
SELECT d.accountId, lp.lastPositiveAt, d.at AS overdraftStartedAt, CAST(d.depth AS DECIMAL(30,2)) AS maxOverdraftDepth,
  CAST(round(CAST(CAST((date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', d.at))
    - date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', lp.lastPositiveAt))) / 3600.0 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS hoursInOverdraft,
  lat.latestBalance, lat.latestBalance >= 0 AS recovered
FROM deep d JOIN lp USING (accountId) LEFT JOIN lat USING (accountId)
ORDER BY overdraftStartedAt, accountId

-- The twenty accounts of the overdraft report with the deepest overdraft.
WITH r AS (WITH ev0 AS (
  SELECT *, CASE WHEN regexp_full_match(occurredAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(occurredAt, '(Z|[+-]\d{2}:\d{2})$') THEN occurredAt ELSE occurredAt || 'Z' END AS TIMESTAMPTZ)) END AS ts,
    CASE WHEN regexp_full_match(ingestedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(ingestedAt, '(Z|[+-]\d{2}:\d{2})$') THEN ingestedAt ELSE ingestedAt || 'Z' END AS TIMESTAMPTZ)) END AS its
  FROM ledger_events),
ev AS (SELECT *, CAST(ts AS DATE) AS date, coalesce(eventType IN ('AccountCreated','AccountDebited','AccountCredited'), false) AS known,
  CASE WHEN eventType IS NOT NULL AND eventType NOT IN ('AccountCreated','AccountDebited','AccountCredited') THEN 'unknown_type'
       WHEN accountId IS NULL THEN 'no_account' WHEN ts IS NULL THEN 'no_time' END AS reason,
  CAST(CASE eventType WHEN 'AccountCreated' THEN initialBalance WHEN 'AccountDebited' THEN -amount WHEN 'AccountCredited' THEN amount END AS DECIMAL(20,2)) AS delta
  FROM ev0),
s AS (SELECT accountId, ts, date, eventType, eventId, delta,
  sum(delta) OVER w AS rs, count(delta) OVER w AS nn, row_number() OVER w AS seq
  FROM ev WHERE known
  WINDOW w AS (PARTITION BY accountId ORDER BY ts ASC NULLS FIRST, CASE WHEN eventType = 'AccountCreated' THEN 0 ELSE 1 END,
               eventId ASC NULLS FIRST, delta ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
b AS (SELECT accountId, ts, date, eventType, eventId, delta, seq,
  CAST(CASE WHEN nn > 0 THEN rs END AS DECIMAL(30,2)) AS rb FROM s WHERE accountId IS NOT NULL),
deep AS (SELECT accountId, rb AS depth, ts AS at FROM (
  SELECT *, row_number() OVER (PARTITION BY accountId ORDER BY rb, seq) AS r FROM b WHERE rb < 0) WHERE r = 1),
lp AS (SELECT d.accountId, max(b.ts) AS lastPositiveAt FROM deep d JOIN b ON b.accountId = d.accountId
  WHERE b.rb >= 0 AND b.ts < d.at GROUP BY 1),
lat AS (SELECT accountId, rb AS latestBalance FROM (
  SELECT *, row_number() OVER (PARTITION BY accountId ORDER BY seq DESC) AS r FROM b WHERE ts IS NOT NULL) WHERE r = 1)
SELECT d.accountId, lp.lastPositiveAt, d.at AS overdraftStartedAt, CAST(d.depth AS DECIMAL(30,2)) AS maxOverdraftDepth,
  CAST(round(CAST(CAST((date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', d.at)) - date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', lp.lastPositiveAt))) / 3600.0 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS hoursInOverdraft, lat.latestBalance, lat.latestBalance >= 0 AS recovered
FROM deep d JOIN lp USING (accountId) LEFT JOIN lat USING (accountId)

)
SELECT CAST(row_number() OVER (ORDER BY maxOverdraftDepth, accountId) AS INTEGER) AS rank, accountId, maxOverdraftDepth,
  overdraftStartedAt, latestBalance, recovered FROM r ORDER BY maxOverdraftDepth, accountId LIMIT 20

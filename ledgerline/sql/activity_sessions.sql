-- Activity sessions per account, split by more than 30 minutes of silence.
WITH ev0 AS (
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
r AS (SELECT accountId, ts FROM ev WHERE known AND accountId IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY accountId ORDER BY ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY accountId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT accountId, min(ts) AS sessionStart, max(ts) + INTERVAL 30 MINUTE AS sessionEnd, CAST(count(*) AS BIGINT) AS events
FROM n GROUP BY accountId, sid

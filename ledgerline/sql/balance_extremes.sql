-- Lowest and highest running balance per account.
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
s AS (SELECT accountId, ts, date, eventType, eventId, delta,
  sum(delta) OVER w AS rs, count(delta) OVER w AS nn, row_number() OVER w AS seq
  FROM ev WHERE known
  WINDOW w AS (PARTITION BY accountId ORDER BY ts ASC NULLS FIRST, CASE WHEN eventType = 'AccountCreated' THEN 0 ELSE 1 END,
               eventId ASC NULLS FIRST, delta ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
b AS (SELECT accountId, ts, date, eventType, eventId, delta, seq,
  CAST(CASE WHEN nn > 0 THEN rs END AS DECIMAL(30,2)) AS rb FROM s WHERE accountId IS NOT NULL)
SELECT accountId, min(rb) AS minBalance, arg_min_null(ts, seq) FILTER (WHERE rb = mn) AS minAt, max(rb) AS maxBalance,
  CAST(count(*) FILTER (WHERE rb < 0) AS BIGINT) AS negativeRows, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT *, min(rb) OVER (PARTITION BY accountId) AS mn FROM b) GROUP BY accountId

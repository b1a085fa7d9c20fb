-- Per day, malformed events as a percentage of dated known-type events.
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
tot AS (SELECT date, count(*) AS totalEvents FROM ev WHERE known AND date IS NOT NULL GROUP BY 1),
bad AS (SELECT coalesce(date, CAST(its AS DATE)) AS date, count(*) AS dlqEvents FROM ev WHERE reason IS NOT NULL GROUP BY 1)
SELECT t.date, CAST(t.totalEvents AS BIGINT) AS totalEvents, CAST(coalesce(b.dlqEvents, 0) AS BIGINT) AS dlqEvents,
  CAST(round(CAST(coalesce(b.dlqEvents, 0) AS DECIMAL(38,0)) * 100 / CAST(t.totalEvents AS DECIMAL(38,0)), 2) AS DOUBLE) AS errorRatePct
FROM tot t LEFT JOIN bad b USING (date) ORDER BY t.date

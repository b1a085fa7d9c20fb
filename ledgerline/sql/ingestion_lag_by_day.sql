-- Per event day: ingestion lag percentiles and counts.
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
l AS (SELECT date, date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', its)) - date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', ts)) AS lag FROM ev WHERE known AND ts IS NOT NULL AND its IS NOT NULL)
SELECT date, CAST(count(*) AS BIGINT) AS events, CAST(quantile_cont(lag, 0.5) AS DOUBLE) AS medianLagSeconds,
  CAST(quantile_cont(lag, 0.99) AS DOUBLE) AS p99LagSeconds, CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS lateEvents,
  CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negativeLag FROM l GROUP BY date

-- Exact percentiles of hours from each creation to the account's first debit.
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
fd AS (SELECT accountId, min(ts) AS firstDebitAt FROM ev WHERE eventType = 'AccountDebited' AND ts IS NOT NULL AND accountId IS NOT NULL GROUP BY 1),
smp AS (SELECT (date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', fd.firstDebitAt)) - date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', c.ts))) / 3600.0 AS h
  FROM ev c JOIN fd USING (accountId) WHERE c.eventType = 'AccountCreated')
SELECT CAST(quantile_cont(h, 0.5) AS DOUBLE) AS median_hours, CAST(quantile_cont(h, 0.9) AS DOUBLE) AS p90_hours,
       CAST(quantile_cont(h, 0.99) AS DOUBLE) AS p99_hours FROM smp

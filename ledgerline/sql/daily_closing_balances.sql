-- End-of-day balance of every account over its active span.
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
k AS (SELECT * FROM ev WHERE known AND accountId IS NOT NULL),
span AS (SELECT accountId, min(date) AS lo, max(date) AS hi FROM k WHERE date IS NOT NULL GROUP BY 1),
cal AS (SELECT accountId, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
dly AS (SELECT accountId, date, sum(delta) AS s, count(delta) AS nn, count(*) AS n FROM k WHERE date IS NOT NULL GROUP BY 1, 2),
und AS (SELECT accountId, sum(delta) AS s, count(delta) AS nn FROM k WHERE ts IS NULL GROUP BY 1),
g AS (SELECT c.accountId, c.date, coalesce(d.n, 0) AS n,
  coalesce(u.nn, 0) + sum(coalesce(d.nn, 0)) OVER w AS nn, coalesce(u.s, 0) + coalesce(sum(d.s) OVER w, 0) AS s
  FROM cal c LEFT JOIN dly d USING (accountId, date) LEFT JOIN und u USING (accountId)
  WINDOW w AS (PARTITION BY c.accountId ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT accountId, date, CAST(CASE WHEN nn > 0 THEN s END AS DECIMAL(38,2)) AS closingBalance, CAST(n AS BIGINT) AS movements FROM g

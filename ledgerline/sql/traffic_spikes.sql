-- Hours far above the previous day's norm, per known type.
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
c AS (SELECT eventType, date_trunc('hour', ts) AS h, count(*) AS c FROM ev WHERE known AND ts IS NOT NULL GROUP BY 1, 2),
span AS (SELECT eventType, min(h) AS lo, max(h) AS hi FROM c GROUP BY 1),
grid AS (SELECT eventType, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span),
f AS (SELECT g.eventType, g.h, coalesce(c.c, 0) AS c FROM grid g LEFT JOIN c USING (eventType, h)),
s AS (SELECT *, row_number() OVER w AS pos, avg(c) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS m,
  stddev_samp(c) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS sd FROM f WINDOW w AS (PARTITION BY eventType ORDER BY h))
SELECT CAST(h AS DATE) AS date, CAST(hour(h) AS INTEGER) AS hour, eventType, CAST(c AS BIGINT) AS eventCount, (c - m) / sd AS zScore
FROM s WHERE pos > 24 AND sd > 0 AND c > m + 3 * sd

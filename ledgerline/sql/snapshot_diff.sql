-- Rows added and removed from version 2 to version 3.
WITH c AS (SELECT accountId, timezone('UTC', ts) AS ts, date, eventType, delta, runningBalance,
  count(*) FILTER (WHERE version = 2) AS a, count(*) FILTER (WHERE version = 3) AS b
  FROM balance_history WHERE version IN (2, 3) GROUP BY ALL)
SELECT accountId, ts, date, eventType, delta, runningBalance, CASE WHEN b > a THEN 'added' ELSE 'removed' END AS change,
  CAST(abs(b - a) AS BIGINT) AS copies FROM c WHERE a <> b

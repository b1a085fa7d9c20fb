-- Per version, accounts whose rows changed since the previous version.
WITH c AS (SELECT version, accountId, ts, date, eventType, delta, runningBalance, count(*) AS n FROM balance_history GROUP BY ALL),
p AS (SELECT DISTINCT version FROM balance_history),
pairs AS (SELECT p.version FROM p JOIN p q ON q.version = p.version - 1),
sides AS (SELECT x.version AS v, c.accountId, c.ts, c.date, c.eventType, c.delta, c.runningBalance,
    CASE WHEN c.version = x.version THEN c.n ELSE 0 END AS a, CASE WHEN c.version = x.version - 1 THEN c.n ELSE 0 END AS b
  FROM pairs x JOIN c ON c.version IN (x.version, x.version - 1)),
r AS (SELECT v, accountId, sum(a) AS a, sum(b) AS b FROM sides GROUP BY v, accountId, ts, date, eventType, delta, runningBalance)
SELECT CAST(v AS INTEGER) AS version, accountId, CAST(sum(b) AS BIGINT) AS rowsBefore, CAST(sum(a) AS BIGINT) AS rowsAfter
FROM r GROUP BY v, accountId HAVING bool_or(a <> b)

-- Event ids found in two or more rows.
SELECT eventId, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT (eventType, occurredAt, accountId, initialBalance, amount, ingestedAt)) AS BIGINT) AS variants,
  CAST(count(DISTINCT accountId) AS BIGINT) AS accounts
FROM ledger_events WHERE eventId IS NOT NULL GROUP BY eventId HAVING count(*) >= 2

-- One row per event id, rows without an id deduplicated exactly.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(ingestedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(ingestedAt, '(Z|[+-]\d{2}:\d{2})$') THEN ingestedAt ELSE ingestedAt || 'Z' END AS TIMESTAMPTZ) END AS its
  FROM ledger_events)
SELECT eventType, eventId, occurredAt, accountId, initialBalance, amount, ingestedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY its ASC NULLS LAST, eventType ASC NULLS FIRST, occurredAt ASC NULLS FIRST,
    accountId ASC NULLS FIRST, initialBalance ASC NULLS FIRST, amount ASC NULLS FIRST, ingestedAt ASC NULLS FIRST) AS r
  FROM t WHERE eventId IS NOT NULL) WHERE r = 1
UNION ALL
SELECT DISTINCT eventType, eventId, occurredAt, accountId, initialBalance, amount, ingestedAt FROM ledger_events WHERE eventId IS NULL

-- Known-type rows with missing, negative or zero money.
SELECT eventId, accountId, eventType, occurredAt, value,
  CASE WHEN value IS NULL THEN 'missing' WHEN value < 0 THEN 'negative' ELSE 'zero' END AS reason FROM (
  SELECT *, CASE WHEN eventType = 'AccountCreated' THEN initialBalance ELSE amount END AS value FROM ledger_events
  WHERE eventType IN ('AccountCreated','AccountDebited','AccountCredited'))
WHERE value IS NULL OR value < 0 OR (value = 0 AND eventType <> 'AccountCreated')

-- Unknown event-type values and the known type each likely meant.
SELECT eventType, CAST(count(*) AS BIGINT) AS rows,
  CASE lower(replace(replace(eventType, ' ', ''), '_', '')) WHEN 'accountcreated' THEN 'AccountCreated'
    WHEN 'accountdebited' THEN 'AccountDebited' WHEN 'accountcredited' THEN 'AccountCredited' END AS matchesKnown
FROM ledger_events WHERE eventType IS NULL OR eventType NOT IN ('AccountCreated','AccountDebited','AccountCredited') GROUP BY eventType

-- Account ids outside the standard form.
SELECT accountId, CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN regexp_full_match(lower(regexp_replace(accountId, '^\s+|\s+$', '', 'g')), 'account-[0-9]{12}') THEN 'case_or_space' ELSE 'other' END AS issue
FROM ledger_events WHERE accountId IS NOT NULL AND NOT regexp_full_match(accountId, 'account-[0-9]{12}') GROUP BY accountId

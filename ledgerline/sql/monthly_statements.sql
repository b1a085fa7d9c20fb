-- Monthly statements per account.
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
m AS (SELECT DISTINCT accountId, date_trunc('month', date)::DATE AS month FROM k WHERE date IS NOT NULL),
agg AS (SELECT m.accountId, m.month,
  CAST(coalesce(sum(k.delta) FILTER (WHERE k.ts IS NULL OR k.date < m.month), 0) AS DECIMAL(38,2)) AS openingBalance,
  CAST(coalesce(sum(k.initialBalance) FILTER (WHERE k.eventType = 'AccountCreated' AND date_trunc('month', k.date) = m.month), 0) AS DECIMAL(38,2)) AS openingsTotal,
  CAST(coalesce(sum(k.amount) FILTER (WHERE k.eventType = 'AccountCredited' AND date_trunc('month', k.date) = m.month), 0) AS DECIMAL(38,2)) AS creditTotal,
  CAST(coalesce(sum(k.amount) FILTER (WHERE k.eventType = 'AccountDebited' AND date_trunc('month', k.date) = m.month), 0) AS DECIMAL(38,2)) AS debitTotal,
  CAST(count(*) FILTER (WHERE date_trunc('month', k.date) = m.month) AS BIGINT) AS movements
  FROM m JOIN k USING (accountId) GROUP BY 1, 2)
SELECT accountId, month, openingBalance, openingsTotal, creditTotal, debitTotal,
  CAST(openingBalance + openingsTotal + creditTotal - debitTotal AS DECIMAL(38,2)) AS closingBalance, movements FROM agg

-- Rows of version 1 of the balance table.
SELECT accountId, timezone('UTC', ts) AS ts, date, eventType, delta, runningBalance FROM balance_history WHERE version = 1

-- uses: mule_account_report
WITH RECURSIVE inside AS (
    SELECT nameorig, namedest, amount
    FROM scoped_ledger
    WHERE nameorig <> namedest
      AND nameorig IN (SELECT namedest FROM mule_account_report)
      AND namedest IN (SELECT namedest FROM mule_account_report)
), links(a, b) AS (
    SELECT nameorig, namedest FROM inside UNION SELECT namedest, nameorig FROM inside
), connected(account, other) AS (
    SELECT namedest, namedest FROM mule_account_report
    UNION
    SELECT account, b FROM connected JOIN links ON other = a
), rings AS (
    SELECT account, min(other) AS ring_id, count(*) AS ring_size FROM connected GROUP BY account
), amounts AS (
    SELECT ring_id, sum(amount) AS moved FROM inside JOIN rings ON nameorig = account GROUP BY ALL
)
SELECT account, mule_score, ring_id, ring_size, coalesce(moved, 0) AS ring_amount
FROM rings
JOIN mule_account_report ON account = namedest
LEFT JOIN amounts USING (ring_id)

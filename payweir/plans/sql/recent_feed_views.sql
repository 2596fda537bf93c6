-- uses: scored_feed
SELECT view_name,
       row_number() OVER (PARTITION BY view_name ORDER BY ts DESC, payment_id DESC)::INT AS row_no,
       payment_id, ts, amount, category, bank_id, risk_score, risk_level, isfraud
FROM (SELECT * FROM scored_feed ORDER BY ts DESC, payment_id DESC LIMIT 80)
JOIN (SELECT unnest(['all', 'fraud', 'high', 'p2p']) AS view_name)
  ON CASE view_name WHEN 'all' THEN true
                    WHEN 'fraud' THEN isfraud = 1
                    WHEN 'high' THEN risk_score >= 70
                    ELSE category = 'P2P' END
QUALIFY row_no <= 16

-- The timed health checks of banks, once each.
SELECT DISTINCT * FROM probes WHERE kind = 'bank' AND bank_id IS NOT NULL AND ts IS NOT NULL

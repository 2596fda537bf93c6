-- uses: scoped_ledger AS history, sender_profiles
WITH received AS (
    SELECT namedest, count(*) AS n, sum(amount) AS total, count(DISTINCT nameorig) AS senders
    FROM history
    WHERE namedest IS NOT NULL
    GROUP BY namedest
)
SELECT coalesce(nameorig, namedest) AS account,
       coalesce(orig_tx_count, 0) AS sent_count,
       coalesce(orig_total_sent, 0) AS sent_total,
       orig_mean_amount AS sent_mean,
       orig_std_amount AS sent_std,
       orig_max_amount AS sent_max,
       coalesce(n, 0) AS received_count,
       coalesce(total, 0) AS received_total,
       coalesce(senders, 0) AS unique_senders
FROM sender_profiles FULL JOIN received ON nameorig = namedest

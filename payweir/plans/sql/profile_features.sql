-- The features that follow from the account statistics in "profiled".
SELECT *,
       if(orig_std_amount = 0, 0,
          greatest(-10, least(10, (amount - orig_mean_amount) / orig_std_amount)))
           AS amount_z_score,
       coalesce(orig_std_amount / orig_mean_amount, 0) AS orig_cv,
       if(dest_tx_count > 5, 1, 0) AS is_high_freq_dest
FROM profiled

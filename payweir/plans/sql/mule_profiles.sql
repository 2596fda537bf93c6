-- One row per receiver of "payments", with its mule score.
SELECT namedest,
       count(DISTINCT nameorig) AS num_senders,
       sum(amount) AS total_received,
       count(*) AS num_transactions,
       avg(amount) AS mean_amount,
       max(amount) AS max_amount,
       avg(round(abs(oldbalancedest + amount - newbalancedest), 2)) AS balance_error_mean,
       count(*) FILTER (oldbalancedest = newbalancedest) AS balance_unchanged,
       count(*) FILTER (isfraud = 1) AS fraud_received,
       if(num_senders > 3, 25, 0)
           + if(balance_unchanged > num_transactions / 2, 35, 0)
           + if(balance_error_mean > 100, 20, 0)
           + if(num_transactions > 5, 10, 0)
           + if(max_amount > 500000, 10, 0) AS mule_score
FROM payments
WHERE namedest IS NOT NULL
GROUP BY namedest

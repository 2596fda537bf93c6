-- The ledger with NaN read as null.
SELECT * REPLACE (
    if(isnan(amount), NULL, amount) AS amount,
    if(isnan(oldbalanceorg), NULL, oldbalanceorg) AS oldbalanceorg,
    if(isnan(newbalanceorig), NULL, newbalanceorig) AS newbalanceorig,
    if(isnan(oldbalancedest), NULL, oldbalancedest) AS oldbalancedest,
    if(isnan(newbalancedest), NULL, newbalancedest) AS newbalancedest
)
FROM ledger

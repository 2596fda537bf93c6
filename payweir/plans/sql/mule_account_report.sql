-- uses: scoped_ledger AS payments, mule_profiles
SELECT * FROM mule_profiles WHERE mule_score >= 50

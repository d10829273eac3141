-- The one merchant to which each account's amounts are credited.
SELECT internal_mid, min(merchant_mid) AS merchant_mid
FROM raw_accounts
WHERE merchant_mid IS NOT NULL
GROUP BY 1

-- Every account with its ancestors, and with itself at distance 0.
SELECT * FROM $account_ancestors
UNION
SELECT internal_mid, internal_mid, 0 FROM raw_accounts WHERE internal_mid IS NOT NULL

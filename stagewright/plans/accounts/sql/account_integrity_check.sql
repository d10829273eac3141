WITH accounts AS (SELECT * FROM raw_accounts WHERE internal_mid IS NOT NULL)
SELECT internal_mid, 'repeated_id' AS problem FROM accounts GROUP BY 1 HAVING count(*) > 1
UNION SELECT internal_mid, 'unknown_parent' FROM accounts
      WHERE parent_mid NOT IN (SELECT internal_mid FROM accounts)
UNION SELECT internal_mid, 'unknown_merchant' FROM accounts
      WHERE merchant_mid NOT IN (SELECT internal_mid FROM accounts)
UNION SELECT internal_mid, 'own_parent' FROM accounts WHERE parent_mid = internal_mid
UNION SELECT internal_mid, 'no_merchant' FROM accounts WHERE merchant_mid IS NULL
UNION SELECT a.internal_mid, 'merchant_mismatch' FROM accounts a
      SEMI JOIN accounts p ON a.parent_mid = p.internal_mid AND a.merchant_mid <> p.merchant_mid
UNION SELECT a.internal_mid, 'outlet_with_children' FROM accounts a
      SEMI JOIN accounts c ON c.parent_mid = a.internal_mid AND c.internal_mid <> a.internal_mid
      WHERE a.account_type IN ('OUT', 'SING')
UNION SELECT a.internal_mid, 'shared_external_id' FROM accounts a
      SEMI JOIN accounts o ON a.external_mid = o.external_mid AND a.internal_mid <> o.internal_mid
UNION SELECT internal_mid, 'bad_sort_code' FROM accounts
      WHERE NOT regexp_full_match(sort_code, '[0-9]{6}|[0-9]{2}-[0-9]{2}-[0-9]{2}')

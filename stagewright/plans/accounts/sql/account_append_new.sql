SELECT internal_mid, parent_mid, merchant_mid, account_type, sort_code FROM stage_accounts
UNION ALL
SELECT internal_mid, parent_mid, merchant_mid, account_type, sort_code
FROM raw_accounts ANTI JOIN stage_accounts USING (internal_mid)

WITH newest AS $newest_accounts
SELECT s.internal_mid, n.parent_mid, n.merchant_mid, s.account_type, s.sort_code
FROM stage_accounts s JOIN newest n USING (internal_mid)
UNION ALL
SELECT internal_mid, parent_mid, merchant_mid, account_type, sort_code
FROM stage_accounts ANTI JOIN newest USING (internal_mid)
UNION ALL
SELECT internal_mid, parent_mid, merchant_mid, account_type, sort_code
FROM newest ANTI JOIN stage_accounts USING (internal_mid)

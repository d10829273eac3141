WITH newest AS $newest_accounts,
incoming AS (
    SELECT n.* FROM stage_accounts s JOIN newest n ON s.internal_mid = n.internal_mid
    UNION ALL
    SELECT * FROM raw_accounts ANTI JOIN stage_accounts USING (internal_mid)
)
SELECT internal_mid, parent_mid, merchant_mid, account_type, sort_code,
       coalesce(left(sort_code, 2) IN ('30', '77', '12', '80'), false) AS settlement_flag
FROM incoming
UNION ALL
SELECT internal_mid, parent_mid, merchant_mid, account_type, sort_code, settlement_flag
FROM stage_accounts ANTI JOIN newest USING (internal_mid)

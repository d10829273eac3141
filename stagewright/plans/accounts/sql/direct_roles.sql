-- Both snapshots reconciled, with the roles that do not depend on other accounts.
SELECT *,
       CASE WHEN account_type = 'INTL' THEN 'Internal'
            WHEN account_type = 'AGNY' THEN 'Agency'
            WHEN account_type IN ('SING', 'OUT') THEN 'Outlet'
            WHEN internal_mid = merchant_mid THEN 'Merchant' END AS direct_role
FROM (
    SELECT coalesce(t.internal_mid, p.internal_mid) AS internal_mid,
           coalesce(t.parent_mid, p.parent_mid) AS parent_mid,
           coalesce(t.merchant_mid, p.merchant_mid) AS merchant_mid,
           coalesce(t.account_type, p.account_type) AS account_type,
           p.current_mid_type AS previous_mid_type
    FROM raw_accounts t FULL JOIN stage_accounts p ON t.internal_mid = p.internal_mid
)

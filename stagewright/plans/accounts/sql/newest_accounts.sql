-- The winning row of each account id in today's snapshot.
SELECT * FROM raw_accounts
WHERE internal_mid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY internal_mid
    ORDER BY load_ts DESC NULLS LAST, sort_code DESC NULLS LAST, parent_mid DESC NULLS LAST,
             merchant_mid DESC NULLS LAST, account_type DESC NULLS LAST
) = 1

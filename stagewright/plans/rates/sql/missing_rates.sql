WITH unrated AS (
    SELECT internal_mid FROM raw_accounts
    WHERE internal_mid IS NOT NULL AND account_type IN ('OUT', 'SING')
      AND open_closed = 'Open' AND NOT test_account
    EXCEPT
    SELECT internal_mid FROM stage_tariffs WHERE service_rate IS NOT NULL
)
SELECT u.internal_mid,
       if(u.internal_mid IN (SELECT internal_mid FROM stage_tariffs), 'null_rate', 'no_tariff')
           AS reason,
       count(f.internal_mid) AS fee_rows, coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS fee_total
FROM unrated u LEFT JOIN stage_fees f ON u.internal_mid = f.internal_mid
GROUP BY u.internal_mid

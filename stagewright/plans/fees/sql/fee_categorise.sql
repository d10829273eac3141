WITH newest AS $newest_fees,
codes(fee_id, category_l1, category_l2, category_l3) AS (
    SELECT 8, 'Repeatable', 'Chargebacks', 'Fees_Chargebacks'
    UNION ALL SELECT 369, 'Non-Repeatable', 'Chargebacks', 'Fees_ChargebacksSuspense'
    UNION ALL SELECT unnest([23379, 27917, 28046, 28279, 28525, 29542]),
                     'Repeatable', 'Chargebacks', 'Fees_MerchChargeback'
),
incoming AS (
    SELECT n.* FROM newest n JOIN stage_fees s USING (internal_mid, period, fee_id)
    UNION ALL
    SELECT * FROM raw_fees ANTI JOIN stage_fees USING (internal_mid, period, fee_id)
)
SELECT * FROM incoming LEFT JOIN codes USING (fee_id)
UNION ALL BY NAME
SELECT * EXCLUDE (insert_ts, update_ts)
FROM stage_fees ANTI JOIN newest USING (internal_mid, period, fee_id)

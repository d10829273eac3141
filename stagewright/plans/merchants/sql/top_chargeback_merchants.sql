WITH totals AS (
    SELECT period, merchant_mid, sum(fee_value)::DECIMAL(28, 2) AS fee_total,
           (sum(fee_value) FILTER (fee_id IN (8, 369, 23379, 27917, 28046, 28279, 28525, 29542)))
               ::DECIMAL(28, 2) AS chargeback_total
    FROM stage_fees JOIN $account_merchants USING (internal_mid)
    WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY 1, 2
)
SELECT period,
       (row_number() OVER (PARTITION BY period ORDER BY chargeback_total DESC, merchant_mid))
           ::INTEGER AS place,
       merchant_mid, chargeback_total, fee_total,
       if(fee_total > 0, chargeback_total::DOUBLE / fee_total::DOUBLE, NULL) AS chargeback_share
FROM totals
WHERE chargeback_total > 0
QUALIFY place <= 10

WITH changes AS (
    SELECT merchant_mid, max(rate_change_date) AS rate_change_date
    FROM $merchant_rate_change
    WHERE merchant_mid IS NOT NULL AND rate_change_date IS NOT NULL
    GROUP BY 1
),
fees AS (
    FROM stage_fees JOIN $account_merchants USING (internal_mid)
    WHERE fee_value IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT merchant_mid, rate_change_date,
       coalesce(sum(fee_value) FILTER (away BETWEEN -3 AND -1), 0)::DECIMAL(28, 2) AS fees_before,
       (count(DISTINCT period) FILTER (away BETWEEN -3 AND -1))::INTEGER AS months_before,
       coalesce(sum(fee_value) FILTER (away BETWEEN 1 AND 3), 0)::DECIMAL(28, 2) AS fees_after,
       (count(DISTINCT period) FILTER (away BETWEEN 1 AND 3))::INTEGER AS months_after
FROM (SELECT *, date_diff('month', rate_change_date, try_cast(period || '-01' AS DATE)) AS away
      FROM changes LEFT JOIN fees USING (merchant_mid))
GROUP BY 1, 2

WITH monthly AS (
    SELECT internal_mid, period, fee_id, fee_value, load_ts
    FROM $newest_fees
    WHERE fee_value IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
),
usual AS (
    SELECT internal_mid, fee_id, quantile_disc(fee_value, 0.5) AS usual_value
    FROM monthly
    GROUP BY 1, 2
    HAVING count(*) >= 3
)
SELECT monthly.*, usual_value, if(fee_value = 0, 'zero', 'too_large') AS finding
FROM monthly JOIN usual USING (internal_mid, fee_id)
WHERE usual_value <> 0
  AND (fee_value = 0 OR abs(fee_value) >= 20 * abs(usual_value::DECIMAL(28, 2)))

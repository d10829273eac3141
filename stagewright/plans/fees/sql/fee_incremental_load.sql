WITH incoming AS (
    SELECT internal_mid, period, fee_id, fee_value, category_l1, category_l2, category_l3
    FROM $latest_day_fees LEFT JOIN fee_dimension USING (fee_id)
),
undisputed AS (FROM incoming QUALIFY count(*) OVER (PARTITION BY internal_mid, period, fee_id) = 1)
SELECT * EXCLUDE (file_name) FROM $merged_fees

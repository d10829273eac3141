SELECT internal_mid, period, fee_id, fee_value, load_ts, category_l1, category_l2, category_l3
FROM $newest_fees LEFT JOIN $fee_definitions USING (fee_id)
WHERE load_ts IS NOT NULL

-- The categorised winners of the load days that are not merged yet.
SELECT internal_mid, period, fee_id, fee_value, category_l1, category_l2, category_l3
FROM $newest_fees LEFT JOIN $fee_definitions USING (fee_id)
WHERE load_ts::DATE > DATE '2024-01-26'

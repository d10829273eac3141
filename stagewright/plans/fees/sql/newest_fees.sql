-- The most recently loaded raw line of each complete key.
SELECT * FROM raw_fees
WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY internal_mid, period, fee_id
    ORDER BY load_ts DESC NULLS LAST, fee_value DESC NULLS LAST, file_name DESC NULLS LAST,
             validation_errors DESC NULLS LAST
) = 1

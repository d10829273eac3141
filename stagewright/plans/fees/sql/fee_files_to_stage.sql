WITH incoming AS (
    SELECT internal_mid, period, fee_id, fee_value, category_l1, category_l2, category_l3,
           path AS file_name
    FROM $fee_file_ingest LEFT JOIN $fee_definitions USING (fee_id)
    WHERE validation_errors IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY internal_mid, period, fee_id ORDER BY load_ts DESC, path DESC, line_no DESC
    ) = 1
),
undisputed AS (FROM incoming)
SELECT * FROM $merged_fees

WITH affected AS (
    SELECT DISTINCT internal_mid, period, fee_id, true AS is_affected FROM raw_fees
    WHERE load_ts::DATE = DATE '2023-12-30'
),
replacements AS (
    SELECT internal_mid, period, fee_id, fee_value AS restored, true AS is_replaced
    FROM raw_fees SEMI JOIN affected USING (internal_mid, period, fee_id)
    WHERE load_ts::DATE <= DATE '2024-01-26' AND load_ts::DATE <> DATE '2023-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY internal_mid, period, fee_id ORDER BY load_ts DESC, fee_value DESC NULLS LAST
    ) = 1
)
SELECT internal_mid, period, fee_id, if(is_replaced, restored, fee_value) AS fee_value,
       category_l1, category_l2, category_l3, insert_ts,
       if(is_replaced AND restored IS DISTINCT FROM fee_value, TIMESTAMP '2024-02-01', update_ts)
           AS update_ts
FROM stage_fees
LEFT JOIN affected USING (internal_mid, period, fee_id)
LEFT JOIN replacements USING (internal_mid, period, fee_id)
WHERE is_affected IS NULL OR is_replaced

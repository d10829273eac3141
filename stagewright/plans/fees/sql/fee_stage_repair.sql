SELECT internal_mid, period, fee_id, fee_value, category_l1, category_l2, category_l3,
       coalesce(min(if(insert_ts::DATE <= DATE '2024-02-01', insert_ts, NULL)) OVER same_key,
                TIMESTAMP '2024-02-01') AS insert_ts,
       update_ts, count(*) OVER same_key AS copies
FROM stage_fees
WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL
WINDOW same_key AS (PARTITION BY internal_mid, period, fee_id)
QUALIFY row_number() OVER (
    PARTITION BY internal_mid, period, fee_id
    ORDER BY update_ts DESC NULLS LAST, fee_value DESC NULLS LAST, category_l1 DESC NULLS LAST,
             category_l2 DESC NULLS LAST, category_l3 DESC NULLS LAST
) = 1

SELECT r.internal_mid, r.period, r.fee_id, r.fee_value,
       if(s.internal_mid IS NULL, 'new', 'existing') AS route,
       s.period AS staged_period, s.fee_id AS staged_fee_id, s.fee_value AS staged_fee_value
FROM raw_fees r LEFT JOIN (
    FROM stage_fees
    QUALIFY row_number() OVER (
        PARTITION BY internal_mid
        ORDER BY insert_ts NULLS LAST, period NULLS LAST, fee_id NULLS LAST, fee_value NULLS LAST
    ) = 1
) s ON r.internal_mid = s.internal_mid

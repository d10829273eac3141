-- The fee stage after an audited upsert. The enclosing statement supplies `incoming`, all source
-- rows, and `undisputed`, those that are alone in having their key.
WITH staged AS (
    SELECT * EXCLUDE (load_ts, validation_errors),
           coalesce(insert_ts::DATE <= DATE '2024-02-01', false) AS matchable
    FROM stage_fees
),
open_rows AS (FROM staged WHERE matchable)
SELECT internal_mid, period, fee_id, fee_value, category_l1, category_l2, category_l3,
       insert_ts, update_ts, file_name
FROM (
    FROM staged WHERE NOT matchable
    UNION ALL BY NAME
    FROM open_rows ANTI JOIN undisputed USING (internal_mid, period, fee_id)
    UNION ALL BY NAME
    SELECT u.*, o.insert_ts, TIMESTAMP '2024-02-01' AS update_ts
    FROM undisputed u JOIN open_rows o USING (internal_mid, period, fee_id)
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-02-01' AS insert_ts, TIMESTAMP '2024-02-01' AS update_ts
    FROM incoming ANTI JOIN open_rows USING (internal_mid, period, fee_id)
)

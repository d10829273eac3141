-- The log after merging, in turn, every load day after 2024-01-26 into a copy of stage_fees.
WITH winners AS (
    SELECT load_ts::DATE AS load_date, internal_mid, period, fee_id, fee_value FROM raw_fees
    WHERE load_date > DATE '2024-01-26' AND internal_mid || period || fee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_date, internal_mid, period, fee_id
        ORDER BY load_ts DESC, fee_value DESC NULLS LAST
    ) = 1
),
matchable AS (
    SELECT internal_mid, period, fee_id, count(*) AS staged, sum(fee_value) AS staged_total
    FROM stage_fees WHERE insert_ts::DATE <= DATE '2024-02-01' GROUP BY ALL
),
steps AS (
    SELECT load_date, period, coalesce(staged, 1) AS held,
           staged IS NULL AND row_number() OVER days = 1 AS is_new,
           held * coalesce(fee_value, 0) - coalesce(
               held * lag(coalesce(fee_value, 0)) OVER days, staged_total, 0) AS difference
    FROM winners LEFT JOIN matchable USING (internal_mid, period, fee_id)
    WINDOW days AS (PARTITION BY internal_mid, period, fee_id ORDER BY load_date)
),
merges AS (
    SELECT load_date, period, count(*) FILTER (is_new) AS inserted_rows,
           sum(if(is_new, 0, held))::BIGINT AS updated_rows, sum(difference) AS difference
    FROM steps GROUP BY ALL
),
opening AS (SELECT period, count(*) AS n, sum(fee_value) AS amount FROM stage_fees GROUP BY ALL)
SELECT load_date, period, inserted_rows, updated_rows,
       (coalesce(n, 0) + sum(inserted_rows) OVER so_far)::BIGINT AS row_count,
       (coalesce(amount, 0) + sum(difference) OVER so_far)::DECIMAL(28, 2) AS fee_total
FROM merges LEFT JOIN opening USING (period)
WINDOW so_far AS (PARTITION BY period ORDER BY load_date)

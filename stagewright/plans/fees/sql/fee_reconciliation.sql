WITH staged AS (
    SELECT internal_mid, period, fee_id, count(*) AS n, sum(fee_value) AS amount
    FROM stage_fees
    WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL
    GROUP BY ALL
)
SELECT period,
       CASE WHEN n IS NULL THEN 'raw_only' WHEN r.fee_id IS NULL THEN 'stage_only'
            WHEN n > 1 THEN 'repeated' WHEN amount IS NOT DISTINCT FROM fee_value THEN 'equal'
            ELSE 'different' END AS status,
       count(*) AS key_count, coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS raw_total,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS stage_total
FROM $newest_fees r FULL JOIN staged USING (internal_mid, period, fee_id)
GROUP BY 1, 2

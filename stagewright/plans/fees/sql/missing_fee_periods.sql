WITH billed AS (
    SELECT DISTINCT internal_mid, fee_id, try_cast(period || '-01' AS DATE) AS billed_in
    FROM stage_fees JOIN $fee_definitions d USING (fee_id)
    WHERE d.category_l1 = 'Repeatable' AND d.category_l2 IS DISTINCT FROM 'Chargebacks'
      AND internal_mid IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT internal_mid, fee_id,
       strftime(billed_in + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
       strftime(next_billed - INTERVAL 1 MONTH, '%Y-%m') AS gap_end,
       (date_diff('month', billed_in, next_billed) - 1)::INTEGER AS gap_months
FROM (SELECT *, lead(billed_in) OVER (PARTITION BY internal_mid, fee_id ORDER BY billed_in)
                    AS next_billed
      FROM billed)
WHERE gap_months > 0

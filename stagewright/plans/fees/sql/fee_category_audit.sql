WITH listed AS (
    SELECT fee_id, count(*) AS n, bool_or(category_l1 || category_l2 || category_l3 IS NULL) AS gaps
    FROM (SELECT DISTINCT * FROM fee_dimension)
    GROUP BY 1
),
staged AS (
    SELECT s.fee_id, count(*) AS lines, sum(fee_value) AS amount,
           count(d.fee_id) FILTER (s.category_l1 IS DISTINCT FROM d.category_l1
                                OR s.category_l2 IS DISTINCT FROM d.category_l2
                                OR s.category_l3 IS DISTINCT FROM d.category_l3) AS stale
    FROM stage_fees s LEFT JOIN $fee_definitions d ON s.fee_id = d.fee_id
    GROUP BY 1
)
SELECT fee_id, coalesce(n, 0) AS definitions,
       CASE WHEN n IS NULL THEN 'unlisted' WHEN n > 1 THEN 'conflicting'
            WHEN gaps THEN 'incomplete' WHEN lines IS NULL THEN 'unused' ELSE 'ok' END AS status,
       coalesce(lines, 0) AS staged_rows, coalesce(amount, 0)::DECIMAL(28, 2) AS fee_total,
       coalesce(stale, 0) AS stale_rows
FROM listed FULL JOIN staged USING (fee_id)
WHERE fee_id IS NOT NULL

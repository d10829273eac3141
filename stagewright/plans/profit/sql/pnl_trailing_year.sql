WITH figures AS (
    SELECT internal_mid, period, try_cast(period || '-01' AS DATE) AS began, max(value) AS value
    FROM $pnl_history
    WHERE internal_mid IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY 1, 2
),
pairs AS (
    SELECT f.*, e.value AS earlier, date_diff('month', e.began, f.began) AS age
    FROM figures f JOIN figures e ON f.internal_mid = e.internal_mid AND e.began <= f.began
)
SELECT internal_mid, period, value,
       coalesce(sum(earlier) FILTER (age < 12), 0)::DECIMAL(28, 2) AS trailing_total,
       (count(earlier) FILTER (age < 12))::INTEGER AS trailing_months,
       max(earlier) FILTER (age = 12) AS year_ago_value
FROM pairs
GROUP BY 1, 2, 3

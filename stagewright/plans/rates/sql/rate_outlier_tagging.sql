WITH tariffs AS (
    SELECT internal_mid, service_rate, industry_code
    FROM stage_tariffs
    LEFT JOIN (SELECT internal_mid, min(industry_code) AS industry_code
               FROM raw_accounts GROUP BY 1) USING (internal_mid)
),
peers AS (
    SELECT industry, rates[(len(rates) + 3) // 4] AS q1, rates[(3 * len(rates) + 3) // 4] AS q3
    FROM (SELECT industry_code AS industry, list_sort(list(service_rate)) AS rates
          FROM tariffs WHERE service_rate IS NOT NULL GROUP BY 1)
)
SELECT tariffs.*, q1, q3,
       CASE WHEN service_rate IS NULL THEN 'missing'
            WHEN 2 * (q1 - service_rate) > 3 * (q3 - q1) THEN 'low'
            WHEN 2 * (service_rate - q3) > 3 * (q3 - q1) THEN 'high' ELSE 'normal' END AS tag
FROM tariffs LEFT JOIN peers ON industry_code IS NOT DISTINCT FROM industry

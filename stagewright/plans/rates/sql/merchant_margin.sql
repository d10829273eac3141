WITH sales AS (
    SELECT t.*, industry, try_cast(period || '-01' AS DATE) AS day
    FROM outlet_turnover t
    LEFT JOIN (SELECT internal_mid, min(industry_code) AS industry FROM raw_accounts GROUP BY 1)
        USING (internal_mid)
    WHERE turnover IS NOT NULL
),
histories AS (
    SELECT card_type,
           list(s ORDER BY industry_code IS NULL, valid_from DESC, rate DESC) AS by_precedence
    FROM interchange_schedule s WHERE rate IS NOT NULL GROUP BY 1
),
lines AS (
    SELECT internal_mid, period, turnover,
           [s.rate FOR s IN by_precedence
            IF s.valid_from <= day AND (s.industry_code IS NULL OR s.industry_code = industry)][1]
               AS rate,
           NULL AS fee_value
    FROM sales LEFT JOIN histories USING (card_type)
    UNION ALL
    SELECT internal_mid, period, NULL, NULL, fee_value FROM stage_fees WHERE fee_value IS NOT NULL
)
SELECT merchant_mid, period, coalesce(sum(turnover), 0)::DECIMAL(28, 2) AS turnover_total,
       coalesce(sum(turnover) FILTER (rate IS NULL), 0)::DECIMAL(28, 2) AS unpriced_turnover,
       coalesce(sum(round(turnover::DECIMAL(20, 2) * rate * 0.01, 2)), 0)::DECIMAL(28, 2)
           AS interchange_cost,
       coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS fee_total,
       (fee_total - interchange_cost)::DECIMAL(28, 2) AS margin
FROM lines JOIN $account_merchants USING (internal_mid)
WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY 1, 2

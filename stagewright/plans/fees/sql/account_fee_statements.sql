SELECT internal_mid, period, count(*) AS line_count,
       coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS fee_total,
       string_agg(coalesce(fee_id::VARCHAR, 'NULL') || '=' || coalesce(fee_value::VARCHAR, 'NULL'),
                  ' | ' ORDER BY fee_id NULLS LAST, fee_value NULLS LAST) AS lines
FROM stage_fees
WHERE internal_mid IS NOT NULL AND period IS NOT NULL
GROUP BY 1, 2

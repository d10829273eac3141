SELECT previous_mid_type, current_mid_type, count(DISTINCT internal_mid) AS accounts,
       coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS fee_total
FROM (SELECT DISTINCT internal_mid, previous_mid_type, current_mid_type FROM $account_hierarchy)
LEFT JOIN stage_fees USING (internal_mid)
WHERE internal_mid IS NOT NULL
GROUP BY 1, 2

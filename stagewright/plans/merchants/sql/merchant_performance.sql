SELECT merchant_mid, period, count(DISTINCT internal_mid) AS accounts,
       coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS fee_total,
       coalesce(sum(fee_value) FILTER (category_l2 = 'Chargebacks'), 0)::DECIMAL(28, 2)
           AS chargeback_total,
       coalesce(sum(value), 0)::DECIMAL(28, 2) AS pnl_total
FROM (FROM stage_fees UNION ALL BY NAME FROM stage_pnl)
JOIN $account_merchants USING (internal_mid)
WHERE period IS NOT NULL
GROUP BY 1, 2

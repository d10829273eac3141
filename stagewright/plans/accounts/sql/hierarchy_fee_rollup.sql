SELECT l.ancestor_mid AS internal_mid, period,
       coalesce(sum(fee_value) FILTER (distance = 0), 0)::DECIMAL(28, 2) AS own_total,
       coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS subtree_total,
       count(DISTINCT f.internal_mid) AS billed_accounts
FROM $account_lineage l JOIN stage_fees f ON l.internal_mid = f.internal_mid
WHERE period IS NOT NULL
GROUP BY 1, 2

SELECT period, depth::INTEGER AS depth,
       if(depth >= 1, category_l1, NULL) AS category_l1,
       if(depth >= 2, category_l2, NULL) AS category_l2,
       if(depth >= 3, category_l3, NULL) AS category_l3,
       count(*) AS row_count, count(DISTINCT internal_mid) AS accounts,
       coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS fee_total
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM $fee_category_backfill)
WHERE period IS NOT NULL
GROUP BY 1, 2, 3, 4, 5

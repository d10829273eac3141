WITH answers AS (
    SELECT DISTINCT ON (fee_id) *, count(*) OVER (PARTITION BY fee_id) AS n
    FROM (SELECT DISTINCT * FROM fee_dimension)
)
SELECT internal_mid, period, s.fee_id, fee_value,
       if(n = 1, a.category_l1, s.category_l1) AS category_l1,
       if(n = 1, a.category_l2, s.category_l2) AS category_l2,
       if(n = 1, a.category_l3, s.category_l3) AS category_l3,
       CASE WHEN n = 1 THEN 'hit' WHEN n > 1 THEN 'ambiguous' ELSE 'miss' END AS lookup
FROM stage_fees s LEFT JOIN answers a ON s.fee_id = a.fee_id

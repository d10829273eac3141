SELECT internal_mid, period, s.fee_id, fee_value,
       if(d.fee_id IS NULL, s.category_l1, d.category_l1) AS category_l1,
       if(d.fee_id IS NULL, s.category_l2, d.category_l2) AS category_l2,
       if(d.fee_id IS NULL, s.category_l3, d.category_l3) AS category_l3,
       insert_ts, update_ts
FROM stage_fees s LEFT JOIN $fee_definitions d ON s.fee_id = d.fee_id

SELECT internal_mid, merchant_mid, current_mid_type,
       coalesce(settles, false) AS settlement_flag, is_member, rate_change_date
FROM (SELECT internal_mid, min(merchant_mid) AS merchant_mid,
             min(current_mid_type) AS current_mid_type
      FROM $account_hierarchy WHERE internal_mid IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT internal_mid, bool_or(settlement_flag) AS settles
           FROM $settlement_flag GROUP BY 1) USING (internal_mid)
LEFT JOIN (SELECT internal_mid, bool_or(is_member) AS is_member
           FROM $tariff_membership GROUP BY 1) USING (internal_mid)
LEFT JOIN (SELECT merchant_mid, max(rate_change_date) AS rate_change_date
           FROM $merchant_rate_change GROUP BY 1) USING (merchant_mid)

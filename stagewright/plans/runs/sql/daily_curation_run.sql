WITH loaded AS $fee_incremental_load
SELECT 'account_hierarchy' AS job, 1 AS step, count(*) AS row_count,
       count(current_mid_type) AS marked_rows
FROM $account_hierarchy
UNION ALL SELECT 'settlement_flag', 2, count(*), count(*) FILTER (settlement_flag)
          FROM $settlement_flag
UNION ALL SELECT 'fee_categorise', 3, count(*), count(category_l1) FROM $fee_categorise
UNION ALL SELECT 'fee_incremental_load', 4, count(*), count(category_l1) FROM loaded
UNION ALL SELECT 'fee_category_backfill', 5, count(*),
                 count(if(d.fee_id IS NULL, l.category_l1, d.category_l1))
          FROM loaded l LEFT JOIN $fee_definitions d ON l.fee_id = d.fee_id
UNION ALL SELECT 'merchant_rate_change', 6, count(*),
                 count(*) FILTER (update_ts = TIMESTAMP '2024-02-01')
          FROM $merchant_rate_change
UNION ALL SELECT 'pnl_history', 7, count(*), count(value) FROM $pnl_history
UNION ALL SELECT 'tariff_membership', 8, count(*), count(*) FILTER (is_member)
          FROM $tariff_membership
UNION ALL SELECT 'dimension_refresh', 9, count(*), count(team) FROM $dimension_refresh
UNION ALL SELECT 'validation_error_report', 10, count(*), count(*) FILTER (error_count > 0)
          FROM $validation_error_report

WITH stacked(table_name, key_parts, whole_row) AS (
    SELECT 'stage_accounts', [internal_mid], to_json(t) FROM stage_accounts t
    UNION ALL
    SELECT 'stage_fees', [internal_mid, period, fee_id::TEXT], to_json(t) FROM stage_fees t
    UNION ALL
    SELECT 'stage_pnl', [internal_mid, period], to_json(t) FROM stage_pnl t
    UNION ALL
    SELECT 'stage_merchant_status', [merchant_mid], to_json(t) FROM stage_merchant_status t
    UNION ALL
    SELECT 'stage_tariffs', [internal_mid], to_json(t) FROM stage_tariffs t
    UNION ALL
    SELECT 'fee_dimension', [fee_id::TEXT], to_json(t) FROM fee_dimension t
),
sized AS (
    SELECT *, list_count(key_parts) = len(key_parts) AS complete,
           count(*) OVER (PARTITION BY table_name, key_parts) AS key_rows
    FROM stacked
)
SELECT table_name, count(whole_row) AS row_count, count(*) FILTER (NOT complete) AS null_key_rows,
       count(DISTINCT key_parts) FILTER (complete) AS key_count,
       count(DISTINCT key_parts) FILTER (complete AND key_rows > 1) AS repeated_keys,
       coalesce(max(key_rows) FILTER (complete), 0) AS max_rows_per_key,
       count(whole_row) - count(DISTINCT whole_row) AS duplicate_rows
FROM (SELECT unnest(['stage_accounts', 'stage_fees', 'stage_pnl', 'stage_merchant_status',
                     'stage_tariffs', 'fee_dimension']) AS table_name)
LEFT JOIN sized USING (table_name)
GROUP BY 1

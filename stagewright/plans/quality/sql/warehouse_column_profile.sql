WITH all_rows AS (
    SELECT 'raw_accounts' AS table_name, COLUMNS(*)::VARCHAR FROM raw_accounts
    UNION ALL BY NAME SELECT 'raw_fees' AS table_name, COLUMNS(*)::VARCHAR FROM raw_fees
    UNION ALL BY NAME SELECT 'raw_pnl' AS table_name, COLUMNS(*)::VARCHAR FROM raw_pnl
    UNION ALL BY NAME SELECT 'raw_managers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_managers
    UNION ALL BY NAME SELECT 'raw_members' AS table_name, COLUMNS(*)::VARCHAR FROM raw_members
    UNION ALL BY NAME
    SELECT 'stage_accounts' AS table_name, COLUMNS(*)::VARCHAR FROM stage_accounts
    UNION ALL BY NAME SELECT 'stage_fees' AS table_name, COLUMNS(*)::VARCHAR FROM stage_fees
    UNION ALL BY NAME SELECT 'stage_pnl' AS table_name, COLUMNS(*)::VARCHAR FROM stage_pnl
    UNION ALL BY NAME
    SELECT 'stage_merchant_status' AS table_name, COLUMNS(*)::VARCHAR FROM stage_merchant_status
    UNION ALL BY NAME
    SELECT 'stage_tariffs' AS table_name, COLUMNS(*)::VARCHAR FROM stage_tariffs
),
counted AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM all_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       count(cell) AS distinct_values,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
       (sum(if(cell = '', n, 0)) FILTER (data_type = 'VARCHAR'))::BIGINT AS empty_rows,
       (sum(if(cell LIKE ' %' OR cell LIKE '% ', n, 0)) FILTER (data_type = 'VARCHAR'))::BIGINT
           AS padded_rows
FROM information_schema.columns LEFT JOIN counted USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_') OR starts_with(table_name, 'stage_')
GROUP BY table_name, column_name

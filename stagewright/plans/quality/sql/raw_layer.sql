-- All raw tables stacked, each row with the name of its table.
SELECT 'raw_accounts' AS table_name, * FROM raw_accounts
UNION ALL BY NAME SELECT 'raw_fees' AS table_name, * FROM raw_fees
UNION ALL BY NAME SELECT 'raw_pnl' AS table_name, * FROM raw_pnl
UNION ALL BY NAME SELECT 'raw_managers' AS table_name, * FROM raw_managers
UNION ALL BY NAME SELECT 'raw_members' AS table_name, * FROM raw_members

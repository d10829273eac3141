WITH sides AS (
    SELECT side, internal_mid,
           list_sort(list(DISTINCT [parent_mid])) AS parents,
           list_sort(list(DISTINCT [merchant_mid])) AS merchants,
           list_sort(list(DISTINCT [account_type])) AS kinds,
           list_sort(list(DISTINCT [sort_code])) AS codes
    FROM (SELECT 'today' AS side, * FROM raw_accounts
          UNION ALL BY NAME SELECT 'previous' AS side, * FROM stage_accounts)
    WHERE internal_mid IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM (
    SELECT internal_mid,
           CASE WHEN p.side IS NULL THEN 'new' WHEN t.side IS NULL THEN 'gone' ELSE 'changed' END
               AS change,
           nullif(concat_ws(',',
               CASE WHEN t.parents <> p.parents THEN 'parent_mid' END,
               CASE WHEN t.merchants <> p.merchants THEN 'merchant_mid' END,
               CASE WHEN t.kinds <> p.kinds THEN 'account_type' END,
               CASE WHEN t.codes <> p.codes THEN 'sort_code' END), '') AS changed_columns
    FROM (FROM sides WHERE side = 'today') t
    FULL JOIN (FROM sides WHERE side = 'previous') p USING (internal_mid)
)
WHERE change <> 'changed' OR changed_columns IS NOT NULL

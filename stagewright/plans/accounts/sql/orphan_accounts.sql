WITH known AS (SELECT internal_mid FROM raw_accounts UNION SELECT internal_mid FROM stage_accounts),
used AS (
    SELECT 'raw_fees' AS table_name, internal_mid FROM raw_fees
    UNION ALL SELECT 'raw_pnl', internal_mid FROM raw_pnl
    UNION ALL SELECT 'stage_tariffs', internal_mid FROM stage_tariffs
),
orphans AS (
    SELECT table_name, internal_mid, count(*) AS row_count
    FROM used ANTI JOIN known USING (internal_mid)
    WHERE internal_mid IS NOT NULL
    GROUP BY 1, 2
)
SELECT table_name, o.internal_mid, row_count,
       CASE WHEN count(k.internal_mid) = 1 THEN min(k.internal_mid) END AS suggested_mid
FROM orphans o LEFT JOIN known k
  ON nullif(ltrim(trim(o.internal_mid, ' '), '0'), '') = ltrim(trim(k.internal_mid, ' '), '0')
GROUP BY 1, 2, 3

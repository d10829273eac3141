WITH lineage AS $account_lineage,
roots AS (
    SELECT * FROM lineage
    WHERE ancestor_mid NOT IN (SELECT internal_mid FROM lineage WHERE distance > 0)
    QUALIFY row_number() OVER (PARTITION BY internal_mid ORDER BY distance, ancestor_mid) = 1
)
SELECT internal_mid, ancestor_mid AS root_mid, distance AS depth,
       coalesce(bool_or(merchant_mid = ancestor_mid), false) AS merchant_agrees
FROM raw_accounts LEFT JOIN roots USING (internal_mid)
WHERE internal_mid IS NOT NULL
GROUP BY 1, 2, 3

WITH enrolled AS (
    SELECT DISTINCT internal_mid FROM raw_accounts
    WHERE external_mid IN (SELECT DISTINCT external_mid FROM raw_members)
)
SELECT t.internal_mid,
       if(t.internal_mid IS NULL, is_member, e.internal_mid IS NOT NULL) AS is_member,
       service_rate
FROM stage_tariffs t LEFT JOIN enrolled e ON t.internal_mid = e.internal_mid

WITH lineage AS $account_lineage
SELECT up.internal_mid, min(up.ancestor_mid) AS loop_id, count(*) AS loop_size
FROM lineage up
JOIN lineage back ON up.ancestor_mid = back.internal_mid AND up.internal_mid = back.ancestor_mid
GROUP BY 1
HAVING count(*) > 1
    OR up.internal_mid IN (SELECT internal_mid FROM raw_accounts WHERE internal_mid = parent_mid)

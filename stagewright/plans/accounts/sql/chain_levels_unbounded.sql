WITH RECURSIVE accounts AS $direct_roles,
offices AS (SELECT DISTINCT internal_mid, parent_mid FROM accounts WHERE direct_role IS NULL),
climb(internal_mid, trail) AS (
    SELECT parent_mid, [parent_mid] FROM accounts WHERE direct_role = 'Outlet'
    UNION
    SELECT o.parent_mid, list_append(c.trail, o.parent_mid)
    FROM climb c JOIN offices o USING (internal_mid)
    WHERE NOT list_contains(c.trail, o.parent_mid)
)
SELECT internal_mid, min(len(trail))::INTEGER AS chain_level, min(len(trail)) > 6 AS beyond_limit
FROM climb
WHERE internal_mid IN (SELECT internal_mid FROM offices)
GROUP BY 1

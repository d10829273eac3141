WITH RECURSIVE links AS (
    SELECT DISTINCT internal_mid, parent_mid FROM raw_accounts
    WHERE internal_mid <> parent_mid AND parent_mid IN (SELECT internal_mid FROM raw_accounts)
),
walks(internal_mid, ancestor_mid, trail) AS (
    SELECT internal_mid, parent_mid, [internal_mid, parent_mid] FROM links
    UNION ALL
    SELECT w.internal_mid, l.parent_mid, list_append(w.trail, l.parent_mid)
    FROM walks w JOIN links l ON w.ancestor_mid = l.internal_mid
    WHERE NOT list_contains(w.trail, l.parent_mid)
)
SELECT internal_mid, ancestor_mid, (min(len(trail)) - 1)::INTEGER AS distance
FROM walks
GROUP BY 1, 2

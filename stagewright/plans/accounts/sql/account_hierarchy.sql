WITH RECURSIVE accounts AS $direct_roles,
climb(internal_mid, height) AS (
    SELECT parent_mid, 1 FROM accounts WHERE direct_role = 'Outlet'
    UNION
    SELECT a.parent_mid, c.height + 1
    FROM climb c JOIN accounts a USING (internal_mid)
    WHERE a.direct_role IS NULL AND c.height < 6
)
SELECT a.internal_mid, parent_mid, merchant_mid, account_type, previous_mid_type,
       coalesce(direct_role, 'Chain_L' || height) AS current_mid_type
FROM accounts a
LEFT JOIN (SELECT internal_mid, min(height) AS height FROM climb GROUP BY 1) USING (internal_mid)

WITH RECURSIVE accounts AS (SELECT * FROM raw_accounts WHERE internal_mid IS NOT NULL),
named(one, other) AS (
    SELECT internal_mid, parent_mid FROM accounts
    UNION SELECT internal_mid, merchant_mid FROM accounts
    UNION SELECT internal_mid, min(internal_mid) OVER (PARTITION BY external_mid)
          FROM accounts WHERE external_mid IS NOT NULL
),
known AS (SELECT * FROM named WHERE other IN (SELECT internal_mid FROM accounts)),
ties AS (SELECT one, other FROM known UNION SELECT other, one FROM known),
-- A group's smallest id has no smaller neighbour, so only such ids need to spread.
spread(origin, internal_mid) AS (
    SELECT internal_mid, internal_mid FROM accounts
    WHERE internal_mid NOT IN (SELECT one FROM ties WHERE other < one)
    UNION
    SELECT origin, other FROM spread JOIN ties ON internal_mid = one WHERE other > origin
),
members AS (SELECT internal_mid, min(origin) AS group_id FROM spread GROUP BY 1)
SELECT internal_mid, group_id, group_size, merchants
FROM members JOIN (
    SELECT group_id, count(DISTINCT internal_mid) AS group_size,
           count(DISTINCT merchant_mid) AS merchants
    FROM members JOIN accounts USING (internal_mid)
    GROUP BY 1
) USING (group_id)

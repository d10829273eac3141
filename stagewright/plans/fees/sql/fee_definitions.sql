-- The most complete dimension row of each fee id.
SELECT * FROM fee_dimension
WHERE fee_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fee_id
    ORDER BY (category_l1 IS NULL)::INT + (category_l2 IS NULL)::INT + (category_l3 IS NULL)::INT,
             category_l1 NULLS FIRST, category_l2 NULLS FIRST, category_l3 NULLS FIRST
) = 1

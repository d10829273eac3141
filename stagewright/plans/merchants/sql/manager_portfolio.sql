WITH managers AS (
    SELECT manager_id, name, team FROM raw_managers
    WHERE manager_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY manager_id
        ORDER BY load_ts DESC NULLS LAST, name DESC NULLS LAST, team DESC NULLS LAST
    ) = 1
),
held AS (
    SELECT internal_mid, min(manager_id) AS holder FROM raw_accounts
    WHERE internal_mid IS NOT NULL
    GROUP BY 1
),
portfolios AS (
    SELECT *, (SELECT count(*) FROM held WHERE holder = manager_id) AS accounts,
           (SELECT coalesce(sum(fee_value), 0) FROM held JOIN stage_fees USING (internal_mid)
            WHERE holder = manager_id)::DECIMAL(28, 2) AS fee_total,
           (SELECT coalesce(sum(value), 0) FROM held JOIN stage_pnl USING (internal_mid)
            WHERE holder = manager_id)::DECIMAL(28, 2) AS pnl_total
    FROM managers
)
SELECT *, (rank() OVER (PARTITION BY team ORDER BY pnl_total DESC))::INTEGER AS team_place
FROM portfolios

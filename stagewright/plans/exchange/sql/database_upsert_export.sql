WITH sent AS (
    SELECT *, coalesce(load_ts::DATE = (SELECT max(load_ts)::DATE FROM raw_managers), false) AS late
    FROM raw_managers
    WHERE manager_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY manager_id, late
        ORDER BY load_ts DESC NULLS LAST, name DESC NULLS LAST, team DESC NULLS LAST
    ) = 1
)
SELECT manager_id, last(name ORDER BY late) AS name, first(team ORDER BY late) AS team
FROM sent
GROUP BY 1

WITH loads AS (
    SELECT internal_mid, period, load_ts, max(value) AS value
    FROM raw_pnl
    WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND load_ts IS NOT NULL
    GROUP BY 1, 2, 3
),
changes AS (
    FROM loads
    WINDOW w AS (PARTITION BY internal_mid, period ORDER BY load_ts)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT internal_mid, period, (row_number() OVER w)::INTEGER AS version_no, value,
       load_ts AS valid_from, lead(load_ts) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY internal_mid, period ORDER BY load_ts)

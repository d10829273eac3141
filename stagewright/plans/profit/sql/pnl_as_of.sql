WITH cutoffs AS (
    SELECT unnest(generate_series(DATE '2023-02-01', DATE '2024-02-01', INTERVAL 1 MONTH)) AS moment
),
known AS (
    SELECT moment, period, value
    FROM raw_pnl JOIN cutoffs ON load_ts < moment
    WHERE internal_mid IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
    QUALIFY row_number() OVER (
        PARTITION BY moment, internal_mid, period ORDER BY load_ts DESC, value DESC NULLS LAST
    ) = 1
)
SELECT moment::DATE AS cutoff, period, count(*) AS accounts,
       coalesce(sum(value), 0)::DECIMAL(28, 2) AS pnl_total
FROM known
GROUP BY 1, 2

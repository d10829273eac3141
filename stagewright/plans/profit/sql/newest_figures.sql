-- The most recently loaded figure of each account and period; null is a key value too.
SELECT internal_mid, period, value, load_ts FROM raw_pnl
QUALIFY row_number() OVER (
    PARTITION BY internal_mid, period ORDER BY load_ts DESC NULLS LAST, value DESC NULLS LAST
) = 1

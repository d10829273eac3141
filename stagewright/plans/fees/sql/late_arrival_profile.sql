WITH arrivals AS (
    SELECT period, date_diff('month', try_cast(period || '-01' AS DATE), min(load_ts)) AS late
    FROM raw_fees
    WHERE internal_mid IS NOT NULL AND fee_id IS NOT NULL AND load_ts IS NOT NULL
      AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY internal_mid, period, fee_id
)
SELECT period, late::INTEGER AS months_late, count(*) AS fee_count,
       max(share) AS share_arrived
FROM (SELECT *, cume_dist() OVER (PARTITION BY period ORDER BY late) AS share FROM arrivals)
GROUP BY 1, 2

WITH moments AS (
    SELECT file_name, load_ts, count(*) AS lines, sum(fee_value) AS amount,
           load_ts > lag(load_ts) OVER (PARTITION BY file_name ORDER BY load_ts)
                     + INTERVAL 30 MINUTE AS opens
    FROM raw_fees
    WHERE file_name IS NOT NULL AND load_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT file_name, min(load_ts) AS session_start, max(load_ts) AS session_end,
       sum(lines)::BIGINT AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS fee_total
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY file_name ORDER BY load_ts) AS session_no
      FROM moments)
GROUP BY file_name, session_no

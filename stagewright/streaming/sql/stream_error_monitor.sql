SELECT table_name, date_trunc('hour', load_ts) AS hour_start, count(*) AS row_count,
       count(validation_errors) AS error_rows, error_rows / row_count AS error_rate,
       row_count >= 20 AND 20 * error_rows > row_count AS alert
FROM (SELECT 'raw_fees' AS table_name, load_ts, validation_errors FROM raw_fees
      UNION ALL SELECT 'raw_pnl', load_ts, validation_errors FROM raw_pnl)
WHERE load_ts IS NOT NULL
GROUP BY 1, 2

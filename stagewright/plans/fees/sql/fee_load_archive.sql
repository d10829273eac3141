SELECT load_ts::DATE AS load_date, count(*) AS row_count,
       count(internal_mid || period || fee_id) AS keyed_rows,
       coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS fee_total,
       coalesce(load_ts::DATE = max(load_ts::DATE) OVER (), false) AS is_latest
FROM raw_fees
GROUP BY 1

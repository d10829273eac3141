WITH counts AS (
    SELECT path, count(*) FILTER (validation_errors IS NULL) AS good,
           count(validation_errors) AS bad,
           sum(fee_value) FILTER (validation_errors IS NULL) AS amount
    FROM $fee_file_ingest
    GROUP BY 1
)
SELECT path,
       nullif(first(path) OVER (PARTITION BY content ORDER BY modified_ts, path), path) AS copy_of,
       try(decode(content)) IS NOT NULL AS decodable, coalesce(good, 0) AS good_rows,
       coalesce(bad, 0) AS bad_rows, coalesce(amount, 0)::DECIMAL(28, 2) AS fee_total
FROM landing_files LEFT JOIN counts USING (path)
WHERE ends_with(path, '.csv')

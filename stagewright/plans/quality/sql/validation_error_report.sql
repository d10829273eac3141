SELECT table_name, count(*) AS error_count, min(validation_errors) AS validation_errors,
       TIMESTAMP '2024-02-01' AS report_ts
FROM $raw_layer
WHERE validation_errors IS NOT NULL
GROUP BY 1

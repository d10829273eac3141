WITH loaded AS (FROM $raw_layer WHERE file_name IS NOT NULL),
different AS (
    SELECT table_name, file_name, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * EXCLUDE (load_ts, validation_errors) FROM loaded)
    GROUP BY 1, 2
),
kinds AS (
    SELECT table_name, file_name, string_agg(DISTINCT kind, ' | ' ORDER BY kind) AS error_kinds
    FROM (SELECT *, split_part(unnest(string_split(validation_errors, '; ')), ':', 1) AS kind
          FROM loaded)
    WHERE kind <> ''
    GROUP BY 1, 2
)
SELECT table_name, file_name, count(*) AS row_count, distinct_rows,
       count(validation_errors) AS error_rows, min(load_ts) AS first_load,
       max(load_ts) AS last_load, error_kinds
FROM loaded
JOIN different USING (table_name, file_name)
LEFT JOIN kinds USING (table_name, file_name)
GROUP BY table_name, file_name, distinct_rows, error_kinds

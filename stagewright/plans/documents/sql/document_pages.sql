WITH files AS (
    SELECT path, string_split(try(decode(content)), chr(12)) AS sheets
    FROM landing_files
    WHERE ends_with(lower(path), '.txt')
)
SELECT path, generate_subscripts(sheets, 1)::INTEGER AS page_no, unnest(sheets) AS text,
       NULL::VARCHAR AS error
FROM files
UNION ALL
SELECT path, 0, NULL, 'not_utf8' FROM files WHERE sheets IS NULL

SELECT path, string_split(path, '/')[-1] AS name, octet_length(content) AS length,
       sha256(content) AS sha256, count(*) OVER (PARTITION BY name) > 1 AS name_clash
FROM landing_files

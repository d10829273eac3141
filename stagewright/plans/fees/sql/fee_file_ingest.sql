WITH files AS (
    SELECT path, modified_ts,
           regexp_split_to_array(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '\r?\n')
               AS lines
    FROM landing_files
    WHERE ends_with(path, '.csv')
),
numbered AS (
    SELECT path, modified_ts, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no,
           [lower(ltrim(trim(title, ' '), '_')) FOR title IN string_split(lines[1], ',')] AS titles
    FROM files
),
split AS (
    SELECT *, [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells,
           len(cells) = len(titles) AS fits
    FROM numbered
    WHERE line_no > 1 AND line <> ''
),
texts AS (
    SELECT *, cells[list_position(titles, 'internal_mid')] AS a,
           cells[list_position(titles, 'period')] AS p,
           cells[list_position(titles, 'fee_id')] AS f,
           cells[list_position(titles, 'fee_value')] AS v
    FROM split
)
SELECT path, line_no::INTEGER AS line_no,
       if(fits AND regexp_full_match(a, '[0-9]+'), a, NULL) AS internal_mid,
       if(fits AND regexp_full_match(p, '[0-9]{4}-(0[1-9]|1[0-2])'), p, NULL) AS period,
       if(fits AND regexp_full_match(f, '[0-9]{1,18}'), f, NULL)::BIGINT AS fee_id,
       if(fits AND regexp_full_match(v, '-?[0-9]{1,16}(\.[0-9]{1,2})?'), v, NULL)::DECIMAL(18, 2)
           AS fee_value,
       modified_ts AS load_ts,
       if(fits, nullif(concat_ws('; ',
           if(internal_mid IS NULL, 'internal_mid', NULL), if(period IS NULL, 'period', NULL),
           if(fee_id IS NULL, 'fee_id', NULL), if(fee_value IS NULL, 'fee_value', NULL)), ''),
          'field_count') AS validation_errors
FROM texts

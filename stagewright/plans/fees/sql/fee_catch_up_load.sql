WITH incoming AS $pending_fees,
undisputed AS (FROM incoming)
SELECT * EXCLUDE (file_name) FROM $merged_fees

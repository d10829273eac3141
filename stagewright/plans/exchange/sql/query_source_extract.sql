SELECT internal_mid, merchant_mid, coalesce(industry_code, 'NULL') AS industry_value,
       rate_change_ts::DATE AS rate_change_date, NULL::VARCHAR AS previous_mid_type
FROM raw_accounts
WHERE open_closed = 'Open' AND rate_change_ts::DATE >= DATE '2023-07-01'

WITH candidates AS (
    SELECT merchant_mid, max(rate_change_ts::DATE) AS changed
    FROM raw_accounts
    WHERE open_closed = 'Open' AND NOT test_account AND rate_change_ts IS NOT NULL
    GROUP BY 1
)
SELECT s.merchant_mid, coalesce(changed, rate_change_date) AS rate_change_date,
       if(changed IS NULL, update_ts, TIMESTAMP '2024-02-01') AS update_ts
FROM stage_merchant_status s LEFT JOIN candidates c
  ON s.merchant_mid = c.merchant_mid AND coalesce(s.rate_change_date < c.changed, true)

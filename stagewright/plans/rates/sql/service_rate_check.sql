WITH outlets AS (
    SELECT internal_mid, min(merchant_mid) AS merchant_mid,
           max(rate_change_ts::DATE) FILTER (rate_change_ts < TIMESTAMP '2024-02-02') AS changed
    FROM raw_accounts
    WHERE internal_mid IS NOT NULL AND account_type IN ('OUT', 'SING')
      AND open_closed = 'Open' AND NOT test_account
    GROUP BY 1
)
SELECT DATE '2024-02-01' AS check_date, internal_mid, merchant_mid,
       if(rates = 1, rate, NULL) AS service_rate, changed AS rate_change_date,
       recorded AS recorded_change_date, coalesce(amount, 0)::DECIMAL(28, 2) AS recent_fees,
       CASE WHEN coalesce(rates, 0) = 0 THEN 'no_rate'
            WHEN rates > 1 THEN 'conflicting_rates'
            WHEN rate NOT BETWEEN 0.25 AND 5 THEN 'implausible_rate'
            WHEN changed > coalesce(recorded, DATE '-infinity') THEN 'change_not_recorded'
            WHEN lines IS NULL THEN 'not_billed' ELSE 'passed' END AS outcome
FROM outlets
LEFT JOIN (SELECT internal_mid, count(DISTINCT service_rate) AS rates, min(service_rate) AS rate
           FROM stage_tariffs GROUP BY 1) USING (internal_mid)
LEFT JOIN (SELECT internal_mid, count(*) AS lines, sum(fee_value) AS amount FROM stage_fees
           WHERE period IN ('2023-11', '2023-12', '2024-01') GROUP BY 1) USING (internal_mid)
LEFT JOIN (SELECT merchant_mid, max(rate_change_date) AS recorded
           FROM stage_merchant_status GROUP BY 1) USING (merchant_mid)

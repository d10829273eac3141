-- Both tables after the run of 2024-02-01, when recent started as a copy of stage_fees.
SELECT if(regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') AND period <= '2023-01',
          'history', 'recent') AS table_name,
       period, count(*) AS row_count, count(DISTINCT internal_mid) AS accounts,
       coalesce(sum(fee_value), 0)::DECIMAL(28, 2) AS fee_total
FROM stage_fees
GROUP BY ALL

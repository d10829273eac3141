-- The raw lines of the latest load day that have a complete key.
SELECT * FROM raw_fees
WHERE load_ts::DATE = (SELECT max(load_ts)::DATE FROM raw_fees)
  AND internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL

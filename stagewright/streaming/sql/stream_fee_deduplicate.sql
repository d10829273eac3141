SELECT DISTINCT internal_mid, period, fee_id, fee_value, file_name FROM raw_fees

SELECT * FROM $merchant_rate_change

SELECT DISTINCT internal_mid, parent_mid, merchant_mid, account_type, previous_mid_type,
                current_mid_type
FROM stage_accounts

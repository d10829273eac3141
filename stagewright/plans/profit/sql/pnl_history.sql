WITH newest AS $newest_figures
SELECT internal_mid, period, n.value FROM newest n LEFT JOIN stage_pnl USING (internal_mid, period)
UNION ALL
SELECT * FROM stage_pnl ANTI JOIN newest USING (internal_mid, period)

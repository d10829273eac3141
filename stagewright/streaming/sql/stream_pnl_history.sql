WITH winners AS (FROM $newest_figures WHERE internal_mid IS NOT NULL AND period IS NOT NULL)
SELECT internal_mid, period, w.value, load_ts
FROM winners w LEFT JOIN stage_pnl USING (internal_mid, period)
UNION ALL
SELECT *, NULL FROM stage_pnl ANTI JOIN winners USING (internal_mid, period)

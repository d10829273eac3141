SELECT internal_mid, period, s.value AS old_value, n.value AS new_value,
       n.value::DECIMAL(27, 2) - s.value AS difference,
       coalesce(sign(s.value) * sign(n.value) = -1, false) AS sign_changed, load_ts
FROM stage_pnl s JOIN $newest_figures n USING (internal_mid, period)
WHERE s.value IS DISTINCT FROM n.value

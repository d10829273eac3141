WITH counted AS (
    SELECT internal_mid, period, fee_id, incoming_rows,
           (SELECT count(*) FROM fee_dimension d WHERE d.fee_id = i.fee_id) AS dimension_rows,
           coalesce(matching, 0) AS matching_rows, coalesce(staged - matching, 0) AS blocked_rows
    FROM (SELECT internal_mid, period, fee_id, count(*) AS incoming_rows
          FROM $latest_day_fees GROUP BY ALL) i
    LEFT JOIN (SELECT internal_mid, period, fee_id, count(*) AS staged,
                      count(*) FILTER (insert_ts::DATE <= DATE '2024-02-01') AS matching
               FROM stage_fees GROUP BY ALL) USING (internal_mid, period, fee_id)
)
SELECT *, if(matching_rows > 0, 'fails', 'duplicates') AS outcome
FROM counted
WHERE incoming_rows * greatest(dimension_rows, 1) + if(matching_rows > 0, 0, blocked_rows) > 1

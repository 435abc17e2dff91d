WITH changes AS (
    SELECT DISTINCT *, sent_at > event_ts + INTERVAL 1 HOUR AS is_late,
           if(is_late, 0, new_quantity::BIGINT - coalesce(old_quantity, 0)) AS moved
    FROM stock_changes
)
SELECT date_trunc('hour', event_ts::TIMESTAMP) AS hour_start,
       coalesce(category, 'UNKNOWN') AS category,
       count(*) FILTER (NOT is_late) AS timely_changes, count(*) FILTER (is_late) AS late_changes,
       sum(greatest(moved, 0))::BIGINT AS units_in, sum(greatest(-moved, 0))::BIGINT AS units_out
FROM changes LEFT JOIN products USING (product_id)
GROUP BY ALL

WITH levels AS (
    SELECT *, total < reorder_point AS is_low,
           seq IS NOT NULL AND total - moved < reorder_point AS was_low
    FROM ${product_totals} JOIN reorder_points USING (product_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_low AND NOT was_low)
                  OVER (PARTITION BY product_id ORDER BY seq NULLS FIRST) AS episode
    FROM levels
    WHERE is_low OR was_low
)
SELECT product_id, episode::INTEGER AS episode_no,
       any_value(event_ts) FILTER (NOT was_low) AS started_at,
       any_value(event_ts) FILTER (NOT is_low) AS ended_at, min(total) AS lowest_available
FROM numbered
GROUP BY product_id, episode

WITH snapshots AS (
    SELECT *
    FROM (SELECT *, DATE '2026-01-01' + unnest(range(90))::INTEGER AS check_date
          FROM ${batch_states})
    WHERE seq IS NULL OR event_ts::DATE <= check_date
    QUALIFY row_number() OVER (PARTITION BY inventory_id, check_date
                               ORDER BY seq DESC NULLS LAST) = 1
), stock AS (
    SELECT check_date, product_id, seasonality,
           coalesce(sum(quantity::BIGINT - reserved_quantity), 0) AS available,
           coalesce(sum(quantity), 0) AS on_hand,
           count(*) FILTER (quantity > 0 AND expiry_date - check_date BETWEEN 1 AND 60) AS near,
           count(*) FILTER (quantity > 0 AND expiry_date < check_date) AS past
    FROM (SELECT *, DATE '2026-01-01' + unnest(range(90))::INTEGER AS check_date FROM products)
    LEFT JOIN (FROM snapshots WHERE status = 'AVAILABLE') USING (product_id, check_date)
    GROUP BY ALL
)
SELECT check_date, count(*) FILTER (available < reorder_point) AS low_stock,
       coalesce(sum(near), 0)::BIGINT AS near_expiry, coalesce(sum(past), 0)::BIGINT AS expired,
       count(*) FILTER (seasonality = 'SUMMER' AND on_hand > max_stock AND month(check_date) < 3)
           AS overstock
FROM (SELECT DATE '2026-01-01' + unnest(range(90))::INTEGER AS check_date)
LEFT JOIN stock USING (check_date)
LEFT JOIN reorder_points USING (product_id)
GROUP BY check_date

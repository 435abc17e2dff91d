WITH moves AS (
    SELECT product_id, moved, event_ts::DATE AS happened_on, sent_on
    FROM ${product_totals}
    LEFT JOIN (SELECT DISTINCT seq, sent_at::DATE AS sent_on FROM stock_changes) USING (seq)
), revisited AS (
    SELECT DISTINCT product_id, stock_date, sent_on AS restated_on
    FROM (SELECT product_id, DATE '2026-01-01' + unnest(range(90))::INTEGER AS stock_date
          FROM products)
    JOIN moves USING (product_id)
    WHERE happened_on <= stock_date AND stock_date < sent_on
)
SELECT product_id, stock_date, restated_on,
       (sum(moved) FILTER (sent_on IS DISTINCT FROM restated_on))::BIGINT AS previous_available,
       sum(moved)::BIGINT AS restated_available,
       count(*) FILTER (sent_on = restated_on) AS late_changes
FROM revisited JOIN moves USING (product_id)
WHERE sent_on IS NULL OR happened_on <= stock_date AND sent_on <= restated_on
GROUP BY ALL
HAVING previous_available <> restated_available

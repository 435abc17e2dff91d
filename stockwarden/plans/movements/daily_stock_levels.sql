SELECT product_id, stock_date,
       (sum(moved) FILTER (seq IS NULL OR event_ts::DATE <= stock_date))::BIGINT
           AS closing_available,
       count(*) FILTER (event_ts::DATE = stock_date) AS change_count,
       coalesce(sum(moved) FILTER (event_ts::DATE = stock_date), 0)::BIGINT AS net_change
FROM (SELECT product_id, DATE '2026-01-01' + unnest(range(90))::INTEGER AS stock_date FROM products)
JOIN ${product_totals} USING (product_id)
GROUP BY ALL

WITH sales AS (
    SELECT category, coalesce(seasonality, 'UNKNOWN') AS seasonality, sale_date, units,
           unnest(range(1, 13))::INTEGER AS month_no
    FROM ${daily_sales} JOIN products USING (product_id)
    WHERE year(sale_date) IN (2024, 2025)
), monthly AS (
    SELECT category, seasonality, month_no,
           sum(if(month(sale_date) = month_no, units, 0))::BIGINT AS units
    FROM sales
    GROUP BY ALL
)
SELECT *, 12 * units / sum(units) OVER (PARTITION BY category, seasonality) AS demand_index,
       (CASE WHEN seasonality <> 'SUMMER' THEN 1
             WHEN month_no IN (6, 7, 8) THEN 1.5
             WHEN month_no IN (9, 10, 11) THEN 1.2
             ELSE 0.8 END)::DECIMAL(3, 2) AS rule_factor
FROM monthly

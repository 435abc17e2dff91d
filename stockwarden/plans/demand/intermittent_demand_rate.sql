WITH days AS (
    SELECT *, sale_date - lag(sale_date, 1, DATE '2023-12-31')
                  OVER (PARTITION BY product_id ORDER BY sale_date) AS gap
    FROM ${daily_sales}
    WHERE year(sale_date) IN (2024, 2025)
), series AS (
    SELECT product_id, list(units::DOUBLE ORDER BY sale_date) AS sizes,
           list(gap::DOUBLE ORDER BY sale_date) AS gaps
    FROM days
    GROUP BY product_id
), smoothed AS (
    SELECT product_id, len(sizes) AS sale_days,
           list_reduce(sizes, lambda so_far, seen: 0.9 * so_far + 0.1 * seen) AS smoothed_size,
           list_reduce(gaps, lambda so_far, seen: 0.9 * so_far + 0.1 * seen) AS smoothed_gap
    FROM series
)
SELECT *, smoothed_size / smoothed_gap AS daily_rate FROM smoothed

WITH valued AS (
    SELECT product_id,
           (greatest(unit_price, 0) * coalesce(sum(units), 0)::BIGINT)::DECIMAL(38, 2)
               AS sales_value
    FROM products LEFT JOIN (FROM ${daily_sales} WHERE year(sale_date) = 2025) USING (product_id)
    GROUP BY product_id, unit_price
), ranked AS (
    SELECT *, row_number() OVER ranking AS value_rank, sum(sales_value) OVER ranking AS so_far,
           sum(sales_value) OVER () AS total
    FROM valued
    WINDOW ranking AS (ORDER BY sales_value DESC, product_id)
)
SELECT product_id, sales_value, value_rank,
       so_far::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - sales_value) * 100 < total * 80 THEN 'A'
            WHEN (so_far - sales_value) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked

WITH RECURSIVE factors AS (
    SELECT month_no, (CASE WHEN month_no IN (6, 7, 8) THEN 1.5
                           WHEN month_no IN (9, 10, 11) THEN 1.2
                           ELSE 0.8 END)::DECIMAL(3, 2) AS factor
    FROM range(1, 13) months(month_no)
), points AS (
    SELECT product_id, 0 AS reviews, reorder_point::BIGINT AS reorder_point
    FROM reorder_points JOIN products USING (product_id)
    WHERE seasonality = 'SUMMER'
    UNION ALL
    SELECT product_id, reviews + 1, round(reorder_point * factor)::BIGINT
    FROM points JOIN factors ON month_no = reviews + 1
)
SELECT product_id, make_date(2026, month_no, 1) AS review_date, factor, reorder_point,
       available < reorder_point AS is_low
FROM points
JOIN factors ON month_no = reviews
JOIN ${stock_position} USING (product_id)

WITH figures AS (
    SELECT product_id, on_hand, unit_price, count(physical_count) AS counts,
           min(physical_count) AS lowest_count, max(physical_count) AS highest_count
    FROM ${stock_position}
    JOIN products USING (product_id)
    LEFT JOIN (SELECT DISTINCT * FROM stock_counts) USING (product_id)
    GROUP BY ALL
)
SELECT product_id, if(counts = 0, 'NOT_COUNTED', 'COUNTS_DISAGREE') AS finding,
       counts, lowest_count, highest_count,
       if(counts = 0, on_hand, highest_count::BIGINT - lowest_count) AS units_in_doubt,
       (units_in_doubt * unit_price)::DECIMAL(38, 2) AS value_in_doubt
FROM figures
WHERE units_in_doubt > if(counts = 0, 0, 5)

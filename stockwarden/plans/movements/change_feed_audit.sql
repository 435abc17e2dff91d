WITH priors AS (
    SELECT seq, lag(s) OVER (PARTITION BY inventory_id ORDER BY seq NULLS FIRST) AS earlier
    FROM ${batch_states} s
)
SELECT seq, inventory_id,
       CASE WHEN op = 'UPDATE' AND earlier IS NULL THEN 'UNKNOWN_BATCH'
            WHEN op = 'INSERT' AND earlier IS NOT NULL THEN 'ALREADY_EXISTS'
            WHEN op = 'UPDATE' AND (old_quantity, old_reserved, old_status, old_count_date)
                 IS DISTINCT FROM (earlier.quantity, earlier.reserved_quantity, earlier.status,
                                   earlier.last_physical_count) THEN 'IMAGE_GAP'
       END AS finding,
       earlier.seq AS prior_seq, old_quantity::BIGINT - earlier.quantity AS unexplained_units
FROM (SELECT DISTINCT * FROM stock_changes) JOIN priors USING (seq)
WHERE finding IS NOT NULL

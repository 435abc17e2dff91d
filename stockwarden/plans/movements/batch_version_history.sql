WITH openers AS (
    SELECT * FROM ${batch_states}
    QUALIFY (quantity, reserved_quantity, status) IS DISTINCT FROM
            lag((quantity, reserved_quantity, status))
                OVER (PARTITION BY inventory_id ORDER BY seq NULLS FIRST)
)
SELECT inventory_id, (row_number() OVER history)::INTEGER AS version_no,
       quantity, reserved_quantity, status, seq AS from_seq, lead(seq) OVER history AS to_seq,
       event_ts AS valid_from, lead(event_ts) OVER history AS valid_to
FROM openers
WINDOW history AS (PARTITION BY inventory_id ORDER BY seq NULLS FIRST)

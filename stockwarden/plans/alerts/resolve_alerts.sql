WITH last_calls AS (
    SELECT * FROM alert_resolutions
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY seq DESC) = 1
)
SELECT alert_id, product_id,
       if(seq IS NULL, is_resolved, true) AS is_resolved,
       if(seq IS NULL, resolved_at, event_ts)::TIMESTAMP AS resolved_at,
       if(seq IS NULL, a.resolved_by, c.resolved_by) AS resolved_by
FROM alerts a LEFT JOIN last_calls c USING (alert_id)

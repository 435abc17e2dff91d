WITH timed AS (
    SELECT date_trunc('month', created_at::DATE)::DATE AS month_start, alert_type, severity,
           if(is_resolved AND resolved_at >= created_at,
              (epoch_us(resolved_at) - epoch_us(created_at)) / 3600e6, NULL) AS took
    FROM alerts
    WHERE created_at IS NOT NULL
)
SELECT month_start, alert_type, severity, count(*) AS alert_count, count(took) AS timed_count,
       count(*) FILTER (took <= 24) AS within_24h, avg(took) AS mean_hours,
       quantile_cont(took, 0.5) AS median_hours, quantile_cont(took, 0.9) AS p90_hours
FROM timed
GROUP BY ALL

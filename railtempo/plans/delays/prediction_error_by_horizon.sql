WITH reports AS (
    SELECT DISTINCT run_date, trip_id, stop_id, recuperation_date, arrival_time, arrival_delay FROM trip_updates
    WHERE arrival_time IS NOT NULL AND recuperation_date <> TIMESTAMP '1970-01-01 00:00:00'
),
outcomes AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY run_date, trip_id, stop_id
        ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC) = 1
)
SELECT least((epoch_us(f.arrival_time) - epoch_us(f.recuperation_date)) // 900000000 * 15, 180)::INT
        AS horizon_minutes,
    count(*) AS forecasts, avg(f.arrival_delay - o.arrival_delay) AS mean_error,
    avg(abs(f.arrival_delay - o.arrival_delay)) AS mean_abs_error
FROM reports f JOIN outcomes o USING (run_date, trip_id, stop_id)
WHERE f.arrival_time > f.recuperation_date AND o.arrival_time <= o.recuperation_date
GROUP BY horizon_minutes

WITH seen AS (
    SELECT DISTINCT recuperation_date, trip_id FROM trip_updates
    WHERE recuperation_date <> TIMESTAMP '1970-01-01 00:00:00'
),
steps AS (
    SELECT recuperation_date AS gap_start, lead(recuperation_date) OVER (ORDER BY recuperation_date) AS gap_end
    FROM (SELECT DISTINCT recuperation_date FROM seen)
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    count(*) AS trips_before, count(*) FILTER (later.trip_id IS NULL) AS trips_lost
FROM steps
JOIN seen earlier ON earlier.recuperation_date = gap_start
LEFT JOIN seen later ON later.recuperation_date = gap_end AND later.trip_id = earlier.trip_id
WHERE gap_end > gap_start + INTERVAL 5400 SECOND
GROUP BY gap_start, gap_end

WITH levels AS (
    SELECT run_date, trip_id, recuperation_date, max(arrival_delay) AS level FROM trip_updates
    WHERE arrival_time IS NOT NULL AND recuperation_date <> TIMESTAMP '1970-01-01 00:00:00' GROUP BY ALL
),
with_next_calm AS (
    SELECT *, min(recuperation_date) FILTER (level <= 300) OVER (
        PARTITION BY run_date, trip_id ORDER BY recuperation_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS closed_at
    FROM levels
)
SELECT run_date, trip_id, min(recuperation_date) AS opened_at, closed_at, max(level) AS peak_delay
FROM with_next_calm WHERE level >= 900 GROUP BY run_date, trip_id, closed_at

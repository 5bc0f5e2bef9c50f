WITH marked AS (
    SELECT *, coalesce(
        recuperation_date
            > lag(recuperation_date) OVER (PARTITION BY trip_id ORDER BY recuperation_date) + INTERVAL 6 HOUR,
        true) AS opens
    FROM trip_updates WHERE recuperation_date <> TIMESTAMP '1970-01-01 00:00:00'
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY trip_id ORDER BY recuperation_date) AS journey FROM marked
)
SELECT trip_id, min(recuperation_date) AS first_seen, max(recuperation_date) AS last_seen, count(*) AS updates,
    first(arrival_delay ORDER BY recuperation_date DESC, arrival_time DESC, arrival_delay DESC)
        FILTER (arrival_time IS NOT NULL) AS final_delay
FROM numbered GROUP BY trip_id, journey

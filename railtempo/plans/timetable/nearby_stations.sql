WITH parents AS (
    SELECT stop_id, min(parent_station) AS parent_station FROM stops GROUP BY stop_id
),
stations AS (
    SELECT stop_id, stop_lat AS lat, stop_lon AS lon FROM stops
    WHERE stop_id IS NOT NULL AND location_type = 1
        AND isfinite(stop_lat + stop_lon) AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY stop_lat, stop_lon) = 1
),
changes AS (
    SELECT coalesce(f.parent_station, from_stop_id) AS one, coalesce(t.parent_station, to_stop_id) AS other
    FROM transfers LEFT JOIN parents f ON f.stop_id = from_stop_id LEFT JOIN parents t ON t.stop_id = to_stop_id
),
pairs AS (
    SELECT a.stop_id AS station_a, b.stop_id AS station_b,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM stations a JOIN stations b ON a.stop_id < b.stop_id
)
SELECT *, EXISTS (
    SELECT 1 FROM changes WHERE (one = station_a AND other = station_b) OR (one = station_b AND other = station_a)
) AS has_transfer
FROM (SELECT * FROM pairs WHERE distance_m <= 1000)

WITH parents AS (
    SELECT stop_id, min(parent_station) AS parent_station FROM stops GROUP BY stop_id
),
served AS (
    SELECT DISTINCT route_id, coalesce(parent_station, stop_id) AS station_id
    FROM trips JOIN stop_times USING (trip_id) LEFT JOIN parents USING (stop_id)
    WHERE route_id IS NOT NULL AND stop_id IS NOT NULL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS stations FROM served
)
SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared_stations,
    count(*) / (a.stations + b.stations - count(*)) AS similarity
FROM sized a JOIN sized b ON b.station_id = a.station_id AND a.route_id < b.route_id
GROUP BY a.route_id, b.route_id, a.stations, b.stations
HAVING count(*) * 10 >= (a.stations + b.stations - count(*)) * 7

WITH RECURSIVE parents AS (
    SELECT stop_id, min(parent_station) AS parent_station FROM stops GROUP BY stop_id
),
calls AS (
    SELECT trip_id, stop_sequence, coalesce(parent_station, stop_id) AS station_id
    FROM stop_times LEFT JOIN parents USING (stop_id)
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
),
rides AS (
    SELECT DISTINCT a.station_id AS one, b.station_id AS other
    FROM calls a JOIN calls b ON b.trip_id = a.trip_id AND b.stop_sequence > a.stop_sequence
),
origin AS (
    SELECT station_id FROM calls GROUP BY station_id ORDER BY count(DISTINCT trip_id) DESC, station_id LIMIT 1
),
reached AS (
    SELECT station_id, 0 AS trains FROM origin
    UNION
    SELECT other, trains + 1 FROM reached JOIN rides ON one = station_id
    WHERE trains < (SELECT count(DISTINCT station_id) FROM calls)
)
SELECT station_id, min(trains) AS trains
FROM (SELECT DISTINCT station_id FROM calls) LEFT JOIN reached USING (station_id) GROUP BY station_id

WITH RECURSIVE parents AS (
    SELECT stop_id, min(parent_station) AS parent_station FROM stops GROUP BY stop_id
),
visits AS (
    SELECT DISTINCT trip_id, coalesce(parent_station, stop_id) AS station_id
    FROM stop_times LEFT JOIN parents USING (stop_id) WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.station_id AS one, b.station_id AS other FROM visits a JOIN visits b USING (trip_id)
),
labels AS (
    SELECT station_id, station_id AS label FROM visits
    UNION
    SELECT other, label FROM labels JOIN links ON one = station_id WHERE label < other
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT station_id, min(label) AS component_id FROM labels GROUP BY station_id)

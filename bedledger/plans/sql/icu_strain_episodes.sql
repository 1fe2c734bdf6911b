WITH numbered AS (
    SELECT hospital, collection_week,
        CASE WHEN icu_used >= 0 AND icu_beds > 0 THEN icu_used / icu_beds END AS occupancy,
        occupancy >= 0.9 AND lag(occupancy) OVER in_order >= 0.9
            AND collection_week - lag(collection_week) OVER in_order = 7 AS goes_on
    FROM beds
    WINDOW in_order AS (PARTITION BY hospital ORDER BY collection_week)
)
SELECT hospital, min(collection_week) AS start_week, max(collection_week) AS end_week,
    count(*) AS weeks, max(occupancy) AS peak_occupancy
FROM (
    SELECT *, count(*) FILTER (goes_on IS NOT true)
        OVER (PARTITION BY hospital ORDER BY collection_week) AS run
    FROM numbered
)
WHERE occupancy >= 0.9
GROUP BY hospital, run

WITH sent AS (
    FROM (
        SELECT hospital, collection_week, max(row_id) AS row_id, unnest(arg_max(measures, row_id))
        FROM usable
        GROUP BY hospital, collection_week
    ) UNPIVOT INCLUDE NULLS (feed_value FOR measure IN (COLUMNS('7_day')))
),
kept AS (FROM hospital_beds UNPIVOT INCLUDE NULLS (stored_value FOR measure IN (COLUMNS('7_day'))))
SELECT *, CASE WHEN stored_value IS NULL THEN 'filled' WHEN feed_value IS NULL THEN 'withdrawn'
               ELSE 'changed' END AS kind
FROM sent JOIN kept USING (hospital, collection_week, measure)
WHERE stored_value IS DISTINCT FROM feed_value

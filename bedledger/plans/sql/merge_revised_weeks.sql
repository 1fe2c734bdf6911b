WITH winners AS (
    SELECT * FROM usable WHERE hospital IN (SELECT hospital_pk FROM hospitals)
    QUALIFY row_number() OVER (PARTITION BY hospital, collection_week ORDER BY row_id DESC) = 1
)
SELECT hospital, collection_week, unnest(coalesce(w.measures, b.measures)),
    CASE WHEN b.hospital IS NULL THEN 'inserted'
         WHEN w.hospital IS NOT NULL AND w.measures IS DISTINCT FROM b.measures THEN 'revised'
         ELSE 'kept' END AS action
FROM beds b FULL JOIN winners w USING (hospital, collection_week)

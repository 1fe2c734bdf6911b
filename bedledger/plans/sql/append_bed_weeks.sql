SELECT hospital, collection_week, row_id, unnest(measures)
FROM usable ANTI JOIN beds USING (hospital, collection_week)
WHERE hospital IN (SELECT hospital_pk FROM hospitals)
   OR hospital IN (SELECT hospital_pk FROM weekly WHERE NOT location_fault)
QUALIFY row_number() OVER (PARTITION BY hospital, collection_week ORDER BY row_id) = 1

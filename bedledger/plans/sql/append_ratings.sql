SELECT (SELECT coalesce(max(id), 0) FROM ratings) + row_number() OVER (ORDER BY file_id, row_id)
    AS id, day, rating, hospital
FROM (
    SELECT hospital_pk AS hospital, * FROM quality WHERE reasons = '' AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hospital_pk, day ORDER BY file_id, row_id) = 1
) ANTI JOIN ratings USING (hospital, day)

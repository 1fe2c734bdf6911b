WITH patches AS (
    SELECT hospital_pk, last(COLUMNS(* EXCLUDE (hospital_pk, row_id, location_fault))
        ORDER BY COLUMNS(* EXCLUDE (hospital_pk, row_id, location_fault)) IS NOT NULL, row_id)
    FROM (SELECT hospital_pk, row_id, location_fault,
                 hospital_name, address, city, fips_code, zip, longitude, latitude FROM weekly)
    GROUP BY hospital_pk
    HAVING NOT bool_or(location_fault)
)
SELECT h.hospital_pk, type, ownership, emergency_services, county_name, state,
    coalesce(p.hospital_name, h.hospital_name) AS hospital_name,
    coalesce(p.address, h.address) AS address, coalesce(p.city, h.city) AS city,
    coalesce(p.fips_code, h.fips_code) AS fips_code, coalesce(p.zip, h.zip) AS zip,
    coalesce(p.longitude, h.longitude) AS longitude, coalesce(p.latitude, h.latitude) AS latitude,
    CASE WHEN p.hospital_pk IS NULL THEN 'untouched' ELSE 'updated' END AS action
FROM hospitals h LEFT JOIN patches p USING (hospital_pk)
UNION ALL BY NAME
SELECT hospital_pk, hospital_name, address, city, fips_code, zip, longitude, latitude,
    'inserted' AS action
FROM weekly ANTI JOIN hospitals USING (hospital_pk)
WHERE hospital_pk IS NOT NULL AND NOT location_fault
QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY row_id) = 1

SELECT *, 'untouched' AS action FROM hospitals ANTI JOIN quality USING (hospital_pk)
UNION ALL BY NAME
SELECT hospital_pk, hospital_name, address, city, fips_code, zip, longitude, latitude,
    q.type, q.ownership, q.emergency_services, q.county_name, q.state, 'updated' AS action
FROM hospitals JOIN quality q USING (hospital_pk)
QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY row_id DESC) = 1
UNION ALL BY NAME
SELECT hospital_pk, type, ownership, emergency_services, county_name, state, 'inserted' AS action
FROM quality ANTI JOIN hospitals USING (hospital_pk)
WHERE hospital_pk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY row_id) = 1

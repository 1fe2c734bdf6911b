SELECT row_id, hospital_pk, collection_week, hospital_name, address, city, fips_code, zip,
    longitude, latitude, unnest(measures), reasons
FROM weekly

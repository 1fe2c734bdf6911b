WITH inherited AS (
    SELECT hospital_pk, collection_week, {
            hospital_name: last_value(hospital_name IGNORE NULLS) OVER in_order,
            address: last_value(address IGNORE NULLS) OVER in_order,
            city: last_value(city IGNORE NULLS) OVER in_order,
            zip: last_value(zip IGNORE NULLS) OVER in_order
        } AS tracked
    FROM (
        SELECT DISTINCT ON (hospital_pk, collection_week) * FROM weekly
        WHERE hospital_pk IS NOT NULL AND collection_week IS NOT NULL AND NOT location_fault
        ORDER BY row_id
    )
    WINDOW in_order AS (PARTITION BY hospital_pk ORDER BY collection_week)
),
changes AS (
    SELECT * FROM inherited
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY hospital_pk ORDER BY collection_week)
)
SELECT hospital_pk, row_number() OVER in_order::INTEGER AS version, collection_week AS valid_from,
    lead(collection_week) OVER in_order AS valid_to, unnest(tracked)
FROM changes
WINDOW in_order AS (PARTITION BY hospital_pk ORDER BY collection_week)

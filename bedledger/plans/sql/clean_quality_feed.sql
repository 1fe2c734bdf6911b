SELECT row_id, day AS quality_date, hospital_pk, type, ownership, emergency_services,
    county_name, state, rating, reasons
FROM quality
WHERE day IS NOT NULL

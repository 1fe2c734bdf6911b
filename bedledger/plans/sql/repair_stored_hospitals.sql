SELECT fixed.*, fixed IS DISTINCT FROM stored AS repaired
FROM (
    SELECT * REPLACE (
        nullif(nullif(type, 'None'), 'nan') AS type,
        nullif(nullif(ownership, 'None'), 'nan') AS ownership,
        nullif(nullif(county_name, 'None'), 'nan') AS county_name,
        nullif(nullif(state, 'None'), 'nan') AS state,
        CASE WHEN regexp_full_match(fips_code, '[0-9]{1,5}(\.0)?')
             THEN lpad(split_part(fips_code, '.', 1), 5, '0') ELSE fips_code END AS fips_code)
    FROM hospitals
) fixed
JOIN hospitals stored ON stored.hospital_pk = fixed.hospital_pk

-- The feeds read by their cell rules, and the bed table under short names.
WITH
markers AS (
    SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A',
            '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing
),
weekly_rows AS (
    SELECT 'feed' AS source, * FROM weekly_feed
    UNION ALL BY NAME
    SELECT 'repairs' AS source, COLUMNS(lambda c: c NOT IN ('longitude', 'latitude'))
    FROM weekly_repairs
),
weekly_cells AS (
    SELECT source, file_id, row_id, column_name, cell,
        CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS number,
        coalesce(number = -999999, false) AS suppressed,
        CASE WHEN NOT suppressed AND NOT list_contains((SELECT missing FROM markers), cell)
             THEN cell END AS text
    FROM weekly_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source, file_id, row_id))))
),
weekly_maps AS (
    SELECT source, file_id, row_id,
        map(list(column_name), list(text)) AS t,
        map(list(column_name), list(CASE WHEN NOT suppressed THEN number END)) AS n,
        bool_or(column_name LIKE '%7_day%' AND text IS NOT NULL AND number IS NULL) AS bad_measure
    FROM weekly_cells
    GROUP BY source, file_id, row_id
),
weekly_parts AS (
    SELECT *,
        regexp_extract(t['collection_week'], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$',
                       ['m', 'd', 'y']) AS slashed,
        regexp_extract_all(t['geocoded_hospital_address'], '\S+') AS words,
        len(words) = 3 AND words[2] LIKE '(_%' AND words[3] LIKE '%_)' AS is_point,
        CASE WHEN is_point THEN [words[2][2:], words[3][:-2]] END AS axes,
        [CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(a AS DOUBLE)) THEN TRY_CAST(a AS DOUBLE) END
         FOR a IN axes] AS degrees
    FROM weekly_maps
),
weekly_typed AS (
    SELECT source, file_id, row_id, t, is_point,
        t['hospital_pk'] AS hospital_pk, t['state'] AS state, t['hospital_name'] AS hospital_name,
        t['address'] AS address, t['city'] AS city, t['fips_code'] AS fips_code,
        CASE WHEN regexp_full_match(t['zip'], ' *[+-]?[0-9]+(\.0+)? *')
             THEN TRY_CAST(split_part(trim(t['zip']), '.', 1) AS INTEGER) END AS zip,
        degrees[1] AS longitude, degrees[2] AS latitude,
        TRY_CAST(CASE
            WHEN t['collection_week'] LIKE '0000%' OR slashed.y = '0000' THEN NULL
            WHEN regexp_full_match(t['collection_week'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN t['collection_week']
            WHEN len(slashed.y) = 4 THEN concat_ws('-', slashed.y, slashed.m, slashed.d)
            WHEN slashed.y >= '69' THEN concat_ws('-', '19' || slashed.y, slashed.m, slashed.d)
            WHEN slashed.y <> '' THEN concat_ws('-', '20' || slashed.y, slashed.m, slashed.d)
        END AS DATE) AS collection_week,
        {
            all_adult_hospital_beds_7_day_avg: n['all_adult_hospital_beds_7_day_avg'],
            all_pediatric_inpatient_beds_7_day_avg: n['all_pediatric_inpatient_beds_7_day_avg'],
            all_adult_hospital_inpatient_bed_occupied_7_day_coverage:
                n['all_adult_hospital_inpatient_bed_occupied_7_day_coverage'],
            all_pediatric_inpatient_bed_occupied_7_day_avg:
                n['all_pediatric_inpatient_bed_occupied_7_day_avg'],
            total_icu_beds_7_day_avg: n['total_icu_beds_7_day_avg'],
            icu_beds_used_7_day_avg: n['icu_beds_used_7_day_avg'],
            inpatient_beds_used_covid_7_day_avg: n['inpatient_beds_used_covid_7_day_avg'],
            staffed_adult_icu_patients_confirmed_covid_7_day_avg:
                n['staffed_icu_adult_patients_confirmed_covid_7_day_avg']
        } AS measures,
        [
            CASE WHEN NOT is_point THEN 'bad_point' END,
            CASE WHEN axes[1] <> 'NA' AND NOT coalesce(abs(longitude) < 180, false)
                 THEN 'bad_longitude' END,
            CASE WHEN axes[2] <> 'NA' AND NOT coalesce(abs(latitude) < 90, false)
                 THEN 'bad_latitude' END,
            CASE WHEN t['zip'] IS NOT NULL AND zip IS NULL THEN 'bad_zip' END
        ] AS location_faults,
        list_count(location_faults) > 0 AS location_fault,
        collection_week IS NULL OR bad_measure AS bed_fault,
        concat_ws(',',
            CASE WHEN hospital_pk IS NULL THEN 'null_key' END,
            list_aggregate(location_faults, 'string_agg', ','),
            CASE WHEN collection_week IS NULL THEN 'bad_week' END,
            CASE WHEN bad_measure THEN 'bad_measure' END) AS reasons,
        list_count([e.value FOR e IN map_entries(n) IF e.key LIKE '%7_day%']) > 0 AS has_measures
    FROM weekly_parts
),
weekly AS (SELECT * FROM weekly_typed WHERE source = 'feed'),
repairs AS (SELECT * FROM weekly_typed WHERE source = 'repairs'),
usable (hospital, collection_week, file_id, row_id, measures, adult_beds, child_beds, adult_used,
        child_used, icu_beds, icu_used, covid, icu_covid) AS (
    SELECT hospital_pk, collection_week, file_id, row_id, measures, unnest(measures)
    FROM weekly
    WHERE hospital_pk IS NOT NULL AND NOT bed_fault AND has_measures
),
file_days AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_argument, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND date_argument NOT LIKE '0000%' THEN TRY_CAST(date_argument AS DATE) END AS day
    FROM feed_files
),
quality_rows AS (
    SELECT 'feed' AS source, * FROM quality_feed
    UNION ALL BY NAME
    SELECT 'repairs' AS source, * EXCLUDE (quality_date) FROM quality_repairs
),
quality_cells AS (
    SELECT source, row_id, file_id,
        CASE WHEN NOT list_contains(missing || ['Not Available'],
                                    COLUMNS(q.* EXCLUDE (source, row_id, file_id)))
             THEN COLUMNS(q.* EXCLUDE (source, row_id, file_id)) END
    FROM quality_rows q, markers
),
quality_text AS (SELECT * EXCLUDE (source) FROM quality_cells WHERE source = 'feed'),
quality_typed AS (
    SELECT source, row_id, file_id, day, facility_id AS hospital_pk, hospital_type AS type,
        hospital_ownership AS ownership, county_name, state,
        CASE WHEN lower(trim(q.emergency_services, ' ')) IN ('yes', 'y', 'true', 't', '1') THEN true
             WHEN lower(trim(q.emergency_services, ' ')) IN ('no', 'n', 'false', 'f', '0')
             THEN false
        END AS emergency_services,
        CASE WHEN regexp_full_match(hospital_overall_rating, ' *[+-]?[0-9]+(\.0+)? *')
             THEN TRY_CAST(split_part(trim(hospital_overall_rating), '.', 1) AS INTEGER)
        END AS rating,
        hospital_overall_rating IS NOT NULL AND NOT coalesce(rating > 0, false) AS bad_rating,
        concat_ws(',', CASE WHEN facility_id IS NULL THEN 'null_key' END,
                       CASE WHEN bad_rating THEN 'bad_rating' END) AS reasons
    FROM quality_cells q LEFT JOIN file_days USING (file_id)
),
quality AS (SELECT * EXCLUDE (source) FROM quality_typed WHERE source = 'feed'),
beds (hospital, collection_week, measures, adult_beds, child_beds, adult_used, child_used, icu_beds,
      icu_used, covid, icu_covid) AS (
    SELECT hospital, collection_week, struct_pack(*COLUMNS('7_day')), COLUMNS('7_day')
    FROM hospital_beds
),
latest_beds AS (
    SELECT * FROM beds WHERE collection_week = (SELECT max(collection_week) FROM beds)
),
weeks AS (
    SELECT collection_week, lag(collection_week) OVER (ORDER BY collection_week) AS previous_week
    FROM (SELECT DISTINCT collection_week FROM beds)
),
covid_steps AS (
    SELECT b.hospital, b.collection_week, previous_week, b.covid - a.covid AS difference
    FROM beds b JOIN weeks USING (collection_week)
    JOIN beds a ON a.hospital = b.hospital AND a.collection_week = previous_week
    WHERE b.covid - a.covid IS NOT NULL
),
state_weeks AS (
    SELECT state, collection_week, sum(adult_used) + sum(child_used) AS used,
        sum(adult_beds) + sum(child_beds) AS total, used / nullif(used + total, 0) AS share
    FROM beds JOIN hospitals ON hospital = hospital_pk
    GROUP BY state, collection_week
),
distances AS (
    SELECT a.hospital_pk, b.hospital_pk AS other,
        2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
    FROM hospitals a JOIN hospitals b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
    WHERE a.longitude IS NOT NULL AND b.longitude IS NOT NULL
),
spellings AS (
    SELECT hospital_pk, zip,
        nullif(trim(regexp_replace(translate(COLUMNS(['hospital_name', 'address']),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' +', ' ', 'g'), ' '), '')
    FROM hospitals
)

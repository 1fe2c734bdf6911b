SELECT hospital_pk, hospital_name, state, collection_week AS latest_week,
    ((SELECT max(collection_week) FROM weeks) - collection_week)::INTEGER AS days_behind,
    adult_beds, icu_beds, covid AS covid_beds, rating, day AS rating_day
FROM hospitals
LEFT JOIN (SELECT DISTINCT ON (hospital) * FROM beds ORDER BY collection_week DESC) b
    ON b.hospital = hospital_pk
LEFT JOIN (
    SELECT DISTINCT ON (hospital) * FROM ratings
    WHERE day IS NOT NULL AND rating IS NOT NULL ORDER BY day DESC, id
) r ON r.hospital = hospital_pk

SELECT level, CASE WHEN level <> 'nation' THEN h.state END AS state,
    CASE WHEN level = 'county' THEN h.county_name END AS county_name, collection_week,
    count(*) AS records, sum(b.icu_beds) AS icu_beds, sum(b.icu_used) AS icu_used,
    sum(b.icu_covid) FILTER (b.icu_covid >= 0) AS icu_covid,
    sum(b.icu_used) / nullif(sum(b.icu_beds), 0) AS occupancy
FROM beds b JOIN hospitals h ON hospital = hospital_pk,
    (VALUES ('county'), ('state'), ('nation')) levels (level)
WHERE b.icu_beds >= 0 AND b.icu_used >= 0
GROUP BY 1, 2, 3, 4

SELECT hospital, collection_week, 'negative' AS rule,
    least(adult_beds, child_beds, adult_used, child_used, icu_beds, icu_used, covid, icu_covid)
        AS observed,
    0::DOUBLE AS bound
FROM beds
WHERE observed < 0
UNION ALL
SELECT * FROM (
    SELECT hospital, collection_week,
        unnest(['adult_over_capacity', 'pediatric_over_capacity', 'icu_over_capacity',
                'icu_covid_over_used']),
        unnest([adult_used, child_used, icu_used, icu_covid]) AS observed,
        unnest([adult_beds, child_beds, icu_beds, icu_used]) AS bound
    FROM beds
)
WHERE observed > bound AND observed >= 0 AND bound >= 0

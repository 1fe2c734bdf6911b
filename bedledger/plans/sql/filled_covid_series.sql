WITH known AS (SELECT hospital, collection_week AS week, covid FROM beds WHERE covid >= 0),
grid AS (SELECT hospital, collection_week FROM (SELECT DISTINCT hospital FROM known), weeks)
SELECT g.hospital, collection_week, a.week < b.week AS filled,
    CASE WHEN a.week = b.week THEN a.covid
         ELSE (a.covid * (b.week - collection_week) + b.covid * (collection_week - a.week))
              / (b.week - a.week) END AS covid_beds
FROM grid g
ASOF JOIN known a ON a.hospital = g.hospital AND a.week <= collection_week
ASOF JOIN known b ON b.hospital = g.hospital AND b.week >= collection_week

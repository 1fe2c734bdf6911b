SELECT 'records_per_week' AS section, NULL::VARCHAR AS item, collection_week,
    'records' AS metric, records::DOUBLE AS value
FROM ($records_per_week)
UNION ALL
SELECT 'bed_summary', NULL, collection_week, metric, value
FROM ($bed_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE collection_week)))
UNION ALL
SELECT 'occupancy_by_rating', rating::VARCHAR, NULL, metric, value
FROM ($occupancy_by_rating) UNPIVOT INCLUDE NULLS (value FOR metric IN (used, total, fraction))
UNION ALL
SELECT 'usage_by_week', NULL, collection_week, metric, value
FROM ($usage_by_week) UNPIVOT INCLUDE NULLS (value FOR metric IN (all_used, used_covid))
UNION ALL
SELECT 'covid_by_state', state, NULL, 'covid_beds', covid_beds FROM ($covid_by_state)
UNION ALL
SELECT 'largest_covid_change', hospital_pk, NULL, metric, value
FROM ($largest_covid_change)
UNPIVOT INCLUDE NULLS (value FOR metric IN (longitude, latitude, changes))
UNION ALL
SELECT 'utilization_by_state', state, collection_week, 'utilization', utilization
FROM ($utilization_by_state)

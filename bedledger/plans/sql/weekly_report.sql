SELECT DATE '2022-07-01' AS report_date, section, item, collection_week, metric, value
FROM (
    SELECT 'records_per_week' AS section, NULL::VARCHAR AS item, collection_week,
        'records' AS metric, records::DOUBLE AS value
    FROM ($records_per_week)
    UNION ALL
    SELECT 'bed_summary_recent', NULL, collection_week, metric, value
    FROM ($bed_summary_recent)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE collection_week)))
    UNION ALL
    SELECT 'occupancy_by_rating_complete', rating::VARCHAR, NULL, metric, value
    FROM ($occupancy_by_rating_complete)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (used, total, fraction))
    UNION ALL
    SELECT 'usage_by_week', NULL, collection_week, metric, value
    FROM ($usage_by_week) UNPIVOT INCLUDE NULLS (value FOR metric IN (all_used, used_covid))
    UNION ALL
    SELECT 'covid_bed_days_by_state', state, NULL, 'covid_bed_days', covid_bed_days
    FROM ($covid_bed_days_by_state)
    UNION ALL
    SELECT 'top_covid_changes', hospital_pk, NULL, 'changes', changes FROM ($top_covid_changes)
    UNION ALL
    SELECT 'utilization_share_by_state', state, collection_week, 'utilization', utilization
    FROM ($utilization_share_by_state)
)

SELECT hospital_pk, state AS stored_state, feed_state, coalesce(feed_rows, 0) AS feed_rows,
    CASE WHEN state IS NULL THEN 'missing' ELSE 'different' END AS kind
FROM hospitals LEFT JOIN (
    SELECT hospital_pk, state AS feed_state, count(*) AS feed_rows
    FROM weekly
    WHERE state IS NOT NULL
    GROUP BY hospital_pk, state
    QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY feed_rows DESC, state) = 1
) USING (hospital_pk)
WHERE state IS NULL OR state <> feed_state

WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1 AS is_header,
        CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END
            || ',' AS closed,
        regexp_extract_all(closed, '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM csv_lines
),
headers AS (
    SELECT file_name, feed,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN fields]
            AS names,
        CASE feed
            WHEN 'weekly' THEN (
                SELECT list(column_name) FROM information_schema.columns
                WHERE table_name = 'weekly_feed'
                  AND column_name NOT IN ('row_id', 'file_id', 'state'))
            ELSE ['Facility ID', 'Hospital Type', 'Hospital Ownership', 'Emergency Services',
                  'County Name', 'State', 'Hospital overall rating']
        END AS required
    FROM records
    WHERE is_header
)
SELECT h.file_name, h.feed, len(names)::INTEGER AS header_fields,
    array_to_string(list_sort([n FOR n IN required IF n NOT IN names]), ',') AS missing_columns,
    array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN required])), ',')
        AS extra_columns,
    list_has_all(names, required) AS loadable,
    count(*) FILTER (line_text <> '') AS records,
    count(*) FILTER (line_text = '') AS empty_records,
    count(*) FILTER (line_text <> '' AND len(fields) < len(names)) AS short_records,
    count(*) FILTER (len(fields) > len(names)) AS long_records
FROM headers h LEFT JOIN records r ON r.file_name = h.file_name AND NOT is_header
GROUP BY h.file_name, h.feed, names, required

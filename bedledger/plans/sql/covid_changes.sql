SELECT b.hospital, b.covid AS latest, a.covid AS previous, abs(b.covid - a.covid) AS changes
FROM latest_beds b JOIN weeks USING (collection_week)
JOIN beds a ON a.hospital = b.hospital AND a.collection_week = previous_week
WHERE changes IS NOT NULL

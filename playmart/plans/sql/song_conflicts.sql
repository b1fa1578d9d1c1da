, measured AS (
    SELECT song_id, count(*) AS records,
           [CASE WHEN count(DISTINCT {'v': artist_id}) > 1 THEN 'artist_id' END, CASE WHEN count(DISTINCT {'v': artist_name}) > 1 THEN 'artist_name' END,
            CASE WHEN count(DISTINCT {'v': duration}) > 1 THEN 'duration' END, CASE WHEN count(DISTINCT {'v': title}) > 1 THEN 'title' END,
            CASE WHEN count(DISTINCT {'v': year}) > 1 THEN 'year' END] AS fields
    FROM dim_songs GROUP BY 1
)
SELECT song_id, records, list_filter(fields, lambda f: f IS NOT NULL) AS fields FROM measured WHERE records > 1

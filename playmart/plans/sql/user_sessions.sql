SELECT user_id, session_id, min(ts) AS started, max(ts) AS ended, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
             THEN (replace(upper(artist), 'ẞ', 'SS'), replace(upper(song), 'ẞ', 'SS')) END) AS distinct_songs,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s
FROM staged_logs WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2

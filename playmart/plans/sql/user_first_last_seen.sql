SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen,
       min(ts) FILTER (WHERE page = 'NextSong') AS first_play,
       max(ts) FILTER (WHERE page = 'NextSong') AS last_play,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
             THEN (replace(upper(artist), 'ẞ', 'SS'), replace(upper(song), 'ẞ', 'SS')) END) AS distinct_songs,
       count(DISTINCT session_id) AS sessions
FROM staged_logs WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1

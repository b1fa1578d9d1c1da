, followed AS (
    SELECT song_id AS from_song, lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time, songplay_id) AS to_song,
           user_id, session_id
    FROM fact_songplays WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND song_id IS NOT NULL
)
SELECT from_song, to_song, count(*) AS transitions, count(DISTINCT (user_id, session_id)) AS sessions
FROM followed WHERE to_song IS NOT NULL GROUP BY 1, 2

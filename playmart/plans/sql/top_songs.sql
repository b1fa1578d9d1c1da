, counted AS (
    SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM fact_songplays WHERE song_id IS NOT NULL GROUP BY 1
),
names AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_name
    FROM dim_songs ORDER BY song_id, title NULLS LAST, artist_name NULLS LAST
)
SELECT CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank, song_id, title, artist_name, plays, listeners
FROM counted LEFT JOIN names USING (song_id) QUALIFY rank <= 20

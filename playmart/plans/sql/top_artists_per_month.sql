, counted AS (
    SELECT year, month, artist_id, count(*) AS plays FROM fact_songplays WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, month, CAST(rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS INTEGER) AS rank,
       artist_id, artist_name, plays
FROM counted LEFT JOIN dim_artists USING (artist_id) QUALIFY rank <= 10

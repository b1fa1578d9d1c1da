SELECT * FROM fact_songplays

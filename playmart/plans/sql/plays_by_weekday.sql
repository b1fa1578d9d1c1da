SELECT t.year, t.week, t.weekday, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact_songplays f JOIN dim_time t USING (start_time) GROUP BY 1, 2, 3

SELECT CAST(hour(start_time) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM fact_songplays GROUP BY 1, 2

SELECT year, month, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(user_id) / count(DISTINCT user_id) END AS plays_per_listener
FROM fact_songplays GROUP BY 1, 2, 3

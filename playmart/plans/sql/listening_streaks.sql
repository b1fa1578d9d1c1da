, daily AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS n FROM plays WHERE user_id IS NOT NULL GROUP BY 1, 2),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run FROM daily),
streaks AS (
    SELECT user_id, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days, CAST(sum(n) AS BIGINT) AS plays
    FROM runs GROUP BY user_id, run
)
SELECT *, days = max(days) OVER (PARTITION BY user_id) AS is_longest FROM streaks

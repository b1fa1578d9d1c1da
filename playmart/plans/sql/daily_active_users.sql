, active AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM staged_logs WHERE user_id IS NOT NULL AND ts IS NOT NULL),
days AS (
    SELECT CAST(unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM active
)
SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau
FROM days d LEFT JOIN active a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day

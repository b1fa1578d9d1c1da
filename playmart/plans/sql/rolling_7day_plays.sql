, days AS (
    SELECT CAST(unnest(generate_series(min(start_time)::DATE::TIMESTAMP, max(start_time)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
    FROM fact_songplays
),
counted AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS n FROM fact_songplays GROUP BY 1)
SELECT d.day, coalesce(any_value(c.n) FILTER (c.day = d.day), 0) AS plays, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS sum_7d,
       coalesce(sum(c.n), 0) / 7 AS avg_7d
FROM days d LEFT JOIN counted c ON c.day BETWEEN d.day - 6 AND d.day GROUP BY d.day

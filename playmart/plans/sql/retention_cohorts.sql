, events AS (SELECT user_id, ts, registration FROM staged_logs WHERE user_id IS NOT NULL AND ts IS NOT NULL AND registration IS NOT NULL),
cohorts AS (SELECT user_id, CAST(date_trunc('month', min(registration)) AS DATE) AS cohort FROM events GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort, CAST((year(ts) - year(cohort)) * 12 + month(ts) - month(cohort) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT user_id) AS active, count(DISTINCT user_id) / cohort_size AS rate
FROM events JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY 1, 2, 3

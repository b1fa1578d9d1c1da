, events AS (SELECT * FROM staged_logs WHERE user_id IS NOT NULL AND ts IS NOT NULL),
cancelled AS (SELECT user_id, min(ts) AS churned_at FROM events WHERE page = 'Cancellation Confirmation' GROUP BY 1)
SELECT user_id, churned_at,
       min(level) FILTER (page = 'Cancellation Confirmation' AND ts = churned_at) AS level,
       count(*) FILTER (page = 'NextSong' AND ts < churned_at) AS plays_before,
       count(DISTINCT CAST(ts AS DATE)) FILTER (ts <= churned_at) AS active_days, min(ts) AS first_seen
FROM events JOIN cancelled USING (user_id) GROUP BY 1, 2

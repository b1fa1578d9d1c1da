SELECT ts, userId, sessionId, itemInSession, page, count(*) AS copies,
       count(DISTINCT src_path) AS files
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) >= 2

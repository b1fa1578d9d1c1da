-- Staging of the raw catalog and log in DuckDB: trim spaces, blank to NULL, lenient casts.
-- Integer text: optional sign, digits, optional fraction (dropped); epoch ms floored to seconds.
staged_songs AS (
    SELECT
        TRY_CAST(NULLIF(regexp_extract(NULLIF(trim(num_songs, ' '), ''), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS num_songs,
        NULLIF(trim(artist_id, ' '), '') AS artist_id,
        TRY_CAST(NULLIF(trim(artist_latitude, ' '), '') AS DOUBLE) AS artist_latitude,
        TRY_CAST(NULLIF(trim(artist_longitude, ' '), '') AS DOUBLE) AS artist_longitude,
        NULLIF(trim(artist_location, ' '), '') AS artist_location,
        NULLIF(trim(artist_name, ' '), '') AS artist_name,
        NULLIF(trim(song_id, ' '), '') AS song_id,
        NULLIF(trim(title, ' '), '') AS title,
        TRY_CAST(NULLIF(trim(duration, ' '), '') AS DOUBLE) AS duration,
        TRY_CAST(NULLIF(regexp_extract(NULLIF(trim(year, ' '), ''), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS SMALLINT) AS year
    FROM song_catalog
),
log_ms AS (
    SELECT *,
        TRY_CAST(NULLIF(regexp_extract(NULLIF(trim(ts, ' '), ''), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS ts_ms,
        TRY_CAST(NULLIF(regexp_extract(NULLIF(trim(registration, ' '), ''), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS reg_ms
    FROM listen_log
),
staged_logs AS (
    SELECT
        NULLIF(trim(artist, ' '), '') AS artist,
        NULLIF(trim(auth, ' '), '') AS auth,
        NULLIF(trim(firstName, ' '), '') AS first_name,
        NULLIF(trim(gender, ' '), '') AS gender,
        TRY_CAST(NULLIF(regexp_extract(NULLIF(trim(itemInSession, ' '), ''), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS item_in_session,
        NULLIF(trim(lastName, ' '), '') AS last_name,
        TRY_CAST(NULLIF(trim(length, ' '), '') AS DOUBLE) AS length,
        NULLIF(trim(level, ' '), '') AS level,
        NULLIF(trim(location, ' '), '') AS location,
        NULLIF(trim(method, ' '), '') AS method,
        NULLIF(trim(page, ' '), '') AS page,
        make_timestamp(((reg_ms - ((reg_ms % 1000) + 1000) % 1000) // 1000) * 1000000) AS registration,
        TRY_CAST(NULLIF(regexp_extract(NULLIF(trim(sessionId, ' '), ''), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS session_id,
        NULLIF(trim(song, ' '), '') AS song,
        NULLIF(trim(status, ' '), '') AS status,
        make_timestamp(((ts_ms - ((ts_ms % 1000) + 1000) % 1000) // 1000) * 1000000) AS ts,
        NULLIF(trim(userAgent, ' '), '') AS user_agent,
        TRY_CAST(NULLIF(regexp_extract(NULLIF(trim(userId, ' '), ''), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS user_id
    FROM log_ms
),
plays AS (
    SELECT * FROM staged_logs WHERE page = 'NextSong' AND ts IS NOT NULL
),
fact_rows AS (
    SELECT p.ts AS start_time, CAST(year(p.ts) AS INTEGER) AS year, CAST(month(p.ts) AS INTEGER) AS month,
           p.user_id, p.level, s.song_id, s.artist_id, p.session_id, p.location, p.user_agent
    FROM plays p
    LEFT JOIN (SELECT * FROM staged_songs WHERE artist_name IS NOT NULL AND title IS NOT NULL) s
      ON replace(upper(p.artist), 'ẞ', 'SS') = replace(upper(s.artist_name), 'ẞ', 'SS')
     AND replace(upper(p.song), 'ẞ', 'SS') = replace(upper(s.title), 'ẞ', 'SS')
),
fact_songplays AS (
    SELECT CAST(row_number() OVER (ORDER BY start_time, user_id NULLS LAST, level NULLS LAST,
               song_id NULLS LAST, artist_id NULLS LAST, session_id NULLS LAST,
               location NULLS LAST, user_agent NULLS LAST) - 1 AS BIGINT) AS songplay_id,
           start_time, year, month, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM fact_rows
),
dim_songs AS (
    SELECT DISTINCT song_id, title, artist_id, artist_name, NULLIF(year, 0) AS year, duration
    FROM staged_songs WHERE song_id IS NOT NULL
),
dim_artists AS (
    SELECT artist_id, artist_name, location, latitude, longitude FROM (
        SELECT artist_id, artist_name, artist_location AS location, artist_latitude AS latitude,
               artist_longitude AS longitude,
               row_number() OVER (PARTITION BY artist_id ORDER BY year DESC NULLS LAST,
                   artist_name NULLS LAST, artist_location NULLS LAST,
                   artist_latitude NULLS LAST, artist_longitude NULLS LAST) AS rn
        FROM staged_songs WHERE artist_id IS NOT NULL
    ) WHERE rn = 1
),
dim_users AS (
    SELECT DISTINCT l.user_id, l.first_name, l.last_name, l.gender, l.level
    FROM staged_logs l
    JOIN (SELECT user_id, max(ts) AS ts FROM staged_logs
          WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id) m
      ON l.user_id = m.user_id AND l.ts = m.ts
),
dim_time AS (
    SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
           CAST(day(start_time) AS INTEGER) AS day,
           CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday,
           CAST(weekofyear(start_time) AS INTEGER) AS week,
           CAST(month(start_time) AS INTEGER) AS month,
           CAST(year(start_time) AS INTEGER) AS year
    FROM (SELECT DISTINCT ts AS start_time FROM plays)
)

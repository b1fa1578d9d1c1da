, keys AS (
    SELECT replace(upper(artist_name), 'ẞ', 'SS') AS ak, replace(upper(title), 'ẞ', 'SS') AS tk, count(*) AS n
    FROM staged_songs WHERE artist_name IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(p.ts AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE k.n >= 1) AS matched,
       count(*) FILTER (WHERE k.n >= 2) AS multi_matched,
       count(*) FILTER (WHERE k.n >= 1) / count(*) AS match_rate
FROM plays p LEFT JOIN keys k
  ON replace(upper(p.artist), 'ẞ', 'SS') = k.ak AND replace(upper(p.song), 'ẞ', 'SS') = k.tk
GROUP BY 1

SELECT upper(replace(artist, 'ß', 'SS')) AS artist_key, upper(replace(song, 'ß', 'SS')) AS song_key, count(*) AS plays, count(DISTINCT user_id) AS listeners, min(ts) AS first_played
FROM plays p
WHERE artist IS NOT NULL AND song IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM staged_songs s WHERE upper(replace(p.artist, 'ß', 'SS')) = upper(replace(s.artist_name, 'ß', 'SS')) AND upper(replace(p.song, 'ß', 'SS')) = upper(replace(s.title, 'ß', 'SS')))
GROUP BY 1, 2 HAVING count(*) >= 3

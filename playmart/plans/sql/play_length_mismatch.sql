SELECT p.ts, p.user_id, s.song_id, p.length, s.duration, p.length - s.duration AS diff
FROM plays p JOIN staged_songs s ON upper(replace(p.artist, 'ß', 'SS')) = upper(replace(s.artist_name, 'ß', 'SS')) AND upper(replace(p.song, 'ß', 'SS')) = upper(replace(s.title, 'ß', 'SS'))
WHERE abs(p.length - s.duration) > 1.0

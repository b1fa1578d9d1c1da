SELECT * FROM staged_songs

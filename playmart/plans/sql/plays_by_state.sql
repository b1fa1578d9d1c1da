, codes AS (
    SELECT songplay_id, user_id,
           unnest(CASE WHEN contains(location, ',') THEN list_distinct(string_split(trim(regexp_extract(location, '[^,]*$')), '-'))
                       ELSE [NULL] END) AS state
    FROM fact_songplays
)
SELECT state, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM codes GROUP BY 1

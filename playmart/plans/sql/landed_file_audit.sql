, loaded AS (
    SELECT src_path AS path, 'log' AS dataset, count(*) AS n FROM listen_log GROUP BY 1
    UNION ALL SELECT src_path, 'song', count(*) FROM song_catalog GROUP BY 1
)
SELECT path, dataset, CASE WHEN n IS NULL THEN 'listed_without_rows' ELSE 'rows_without_listing' END AS issue, coalesce(n, 0) AS rows
FROM (SELECT path, dataset, true AS listed FROM landed_files) FULL JOIN loaded USING (path, dataset)
WHERE n IS NULL OR listed IS NULL

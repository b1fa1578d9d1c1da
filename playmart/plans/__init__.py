"""Jobs built from the operators: staging, the star schema, pipelines, checks and analytics.

Each module has DataFrame-level builders and entry functions that take the session and the
folder of raw tables (``song_catalog.parquet``, ``listen_log.parquet``, ``landed_files.parquet``,
``raw_lines.parquet``).
"""

"""Sources: JSON Lines readers and the stored raw tables."""
from playmart.sources.tables import landed_files, raw_lines, raw_logs, raw_songs, read_table

__all__ = [
    "landed_files", "raw_lines", "raw_logs", "raw_songs",
     "read_table",
]

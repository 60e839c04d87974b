"""Sources and sinks: raw dump lines, the ratings CSV and Parquet tables."""

from encore.sources.listen_log import (
    LISTEN_FIELDS,
    log_line_rejects,
    parse_log_lines,
    read_listen_log_text,
)
from encore.sources.ratings_csv import (
    RATINGS_HEADER,
    export_quality,
    read_ratings_csv,
    read_ratings_lines,
    scan_ratings,
    scan_track_names,
    write_ratings_csv,
)
from encore.sources.tables import read_table

__all__ = [
    "LISTEN_FIELDS",
    "RATINGS_HEADER",
    "export_quality",
    "log_line_rejects",
    "parse_log_lines",
    "read_listen_log_text",
    "read_ratings_csv",
    "read_ratings_lines",
    "read_table",
    "scan_ratings",
    "scan_track_names",
    "write_ratings_csv",
]

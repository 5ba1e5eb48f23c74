"""Sources, sinks and catalog access."""

from .catalog import list_catalog, register_views, run_sql, schema_report
from .files import (
    load_table,
    parse_csv_line,
    read_lines,
    read_ragged_csv,
    read_table,
    read_typed_csv,
    read_word_list,
    stream_lines,
)

__all__ = [
    "list_catalog",
    "load_table",
    "parse_csv_line",
    "read_lines",
    "read_ragged_csv",
    "read_table",
    "read_typed_csv",
    "read_word_list",
    "register_views",
    "run_sql",
    "schema_report",
    "stream_lines",
]

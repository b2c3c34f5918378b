"""Reading the two exports, checking their schemas, and writing tables."""

from searchcredit.sources.exports import (
    SEARCH_REQUIRED,
    EVENT_REQUIRED,
    read_search_export,
    read_event_export,
    read_country_codes,
    check_required,
)
from searchcredit.sources.tables import shared_dir, table_path, write_table, read_table, table_exists

__all__ = [
    "SEARCH_REQUIRED",
    "EVENT_REQUIRED",
    "read_search_export",
    "read_event_export",
    "read_country_codes",
    "check_required",
    "shared_dir",
    "table_path",
    "write_table",
    "read_table",
    "table_exists",
]

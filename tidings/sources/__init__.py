"""Input tables: declared schemas and readers."""

from tidings.sources.tables import (
    ARTICLES_SCHEMA,
    BEHAVIORS_SCHEMA,
    HISTORY_SCHEMA,
    SCHEMAS,
    STOP_WORDS_SCHEMA,
    read_articles,
    read_behaviors,
    read_history_train,
    read_history_valid,
    read_raw,
    read_stop_words,
    read_table,
    scan_tables,
    table_path,
)

__all__ = [
    "ARTICLES_SCHEMA",
    "BEHAVIORS_SCHEMA",
    "HISTORY_SCHEMA",
    "SCHEMAS",
    "STOP_WORDS_SCHEMA",
    "read_articles",
    "read_behaviors",
    "read_history_train",
    "read_history_valid",
    "read_raw",
    "read_stop_words",
    "read_table",
    "scan_tables",
    "table_path",
]

"""Reading the source tables, writing results, manifests and models."""

from retention.sources.tables import (
    SCHEMAS,
    SourceBundle,
    load_sources,
    read_table,
    source_counts,
    write_table,
)

__all__ = ["SCHEMAS", "SourceBundle", "load_sources", "read_table", "source_counts", "write_table"]

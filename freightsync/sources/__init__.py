"""Sources and sinks: checked Parquet sources and the replica store."""

from freightsync.sources.stores import (
    CatalogSources,
    FrameSources,
    JdbcSources,
    ParquetSources,
    ReplicaStore,
    SchemaMismatch,
    Sources,
    checked,
    positional,
    scan_query,
    schema_report,
)

__all__ = [
    "CatalogSources",
    "FrameSources",
    "JdbcSources",
    "ParquetSources",
    "ReplicaStore",
    "SchemaMismatch",
    "Sources",
    "checked",
    "positional",
    "scan_query",
    "schema_report",
]

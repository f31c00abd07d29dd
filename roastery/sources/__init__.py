"""Reading raw sources and lookups, landing batches, and storing published tables."""

from roastery.sources.raw import SOURCE_TABLES, SchemaMismatch, Sources, read_source

__all__ = ["SOURCE_TABLES", "SchemaMismatch", "Sources", "read_source"]

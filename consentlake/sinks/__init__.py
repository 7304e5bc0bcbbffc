"""Table storage: the lake catalog, replace and append sinks, schema growth."""

from consentlake.sinks.lake import Lake, SchemaChangeRefused

__all__ = ["Lake", "SchemaChangeRefused"]

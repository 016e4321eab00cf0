"""Sources and sinks: declared schemas, table readers, CSV, JDBC and the saved extract."""

from assayer.sources.schemas import (
    LOOKUPS,
    PREDICTIONS_SCHEMA,
    PROPERTIES_SCHEMA,
    lookup_schema,
)
from assayer.sources.tables import (
    SchemaMismatchError,
    nan_to_null,
    read_lookup,
    read_predictions,
    read_properties,
    read_table,
)

__all__ = [
    "LOOKUPS",
    "PREDICTIONS_SCHEMA",
    "PROPERTIES_SCHEMA",
    "SchemaMismatchError",
    "lookup_schema",
    "nan_to_null",
    "read_lookup",
    "read_predictions",
    "read_properties",
    "read_table",
]

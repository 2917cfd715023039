"""Sources and sinks: declared schemas, validated reads, warehouse tables and layouts."""

from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.reader import Sources, read_source
from starloom.sources.tables import Warehouse

__all__ = ["SOURCE_SCHEMAS", "Sources", "read_source", "Warehouse"]

"""Table schemas, validated readers and sinks."""

from hourbank.sources.schemas import SCHEMAS, SchemaMismatch
from hourbank.sources.tables import Ledger, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "Ledger", "read_table"]

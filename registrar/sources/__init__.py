"""Reading and writing record tables and feeds."""

from registrar.sources.tables import (FEED_SCHEMAS, RECORD_SCHEMAS, RECORD_TABLES, Database,
                                      SchemaMismatch, check_schema, load_tables, read_table,
                                      read_tables)

__all__ = ["Database", "FEED_SCHEMAS", "RECORD_SCHEMAS", "RECORD_TABLES", "SchemaMismatch",
           "check_schema", "load_tables", "read_table", "read_tables"]

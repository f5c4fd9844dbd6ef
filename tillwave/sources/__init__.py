"""Reading topic tables and giving their records identity and order."""

from tillwave.sources.topics import (
    arrival_order,
    distinct_records,
    read_table,
    record_identity,
)

__all__ = ["arrival_order", "distinct_records", "read_table", "record_identity"]

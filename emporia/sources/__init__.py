"""Reading the store's tables and writing new snapshots of them."""

from emporia.sources.store import Store, counted, read_table

__all__ = ["Store", "counted", "read_table"]

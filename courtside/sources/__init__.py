"""Reading and writing the booking tables."""

from courtside.sources.tables import Tables, unique_rows, unique_table

__all__ = ["Tables", "unique_rows", "unique_table"]

"""Writing a job's tables and going on from one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtside.sources.shared import shared_folder
from courtside.sources.sinks import publish
from courtside.sources.tables import Tables


def published(tables: dict[str, DataFrame], result: str, on: Tables, output: str | None = None,
              touched: dict[str, list[DataFrame]] | None = None) -> DataFrame:
    """Publish ``tables`` under ``output`` (a folder in the shared one if not given) and return table ``result`` as written."""
    version = publish(tables, output or f"{shared_folder(on.spark)}/published", on, touched)
    return on.spark.read.schema(tables[result].schema).parquet(f"{version}/{result}.parquet")

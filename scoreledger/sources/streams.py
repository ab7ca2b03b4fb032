"""Ledger tables as Structured Streaming sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the files of one ledger table with its declared schema.

    ``root/<name>.parquet`` may be a folder that receives new files or a single file; a single file is
    addressed through a one-file glob because the file source lists folders, not files. A micro-batch takes
    up to ``max_files_per_trigger`` files; None takes all that have arrived.
    """
    path = table_path(root, name)
    is_dir = not os.path.isfile(path) if "://" not in path else True
    source = path if is_dir else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)

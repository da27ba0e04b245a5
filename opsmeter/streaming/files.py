"""Files of a declared table read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsmeter.sources.schemas import schema_of


def file_stream(spark: SparkSession, table: str, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``table`` at ``source`` as a stream with the declared schema.

    ``source`` is a landing folder, or a single file or glob whose parent is
    taken as the base folder.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        # A single file: watch it through a one-name glob under its folder,
        # since a file stream's base path has to be a folder.
        parent, name = path.rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)

"""Enrich billing usage as it arrives, with Structured Streaming.

Usage files are read as a stream with their declared schema and joined to
the static dimension tables by the same lookups as the batch enrichment
(stream-static left joins, so each arriving row is emitted once with the
versions in force at its start).  Rows are appended to a Parquet table by
the file sink, whose commit log and the query's checkpoint make a restart
resume exactly where it stopped: no file is processed twice and none is
skipped, whatever the micro-batch split.

The dimension tables are those that existed when the stream was started;
versions written later apply from its next start on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from opsmeter.models.billing import BILLING_USAGE
from opsmeter.plans.model import enriched_rows
from opsmeter.sources.tables import Tables
from opsmeter.streaming.files import file_stream


def usage_stream(tables: Tables, source: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Billing usage files at ``source`` as a stream with the declared schema.

    ``source`` is a landing folder, or a single file or glob whose parent is
    taken as the base folder.
    """
    return file_stream(tables.spark, "billing_usage", source, max_files_per_trigger)


def start_usage_enrichment(tables: Tables, source: str, output: str, checkpoint: str, *,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the enrichment stream from ``source`` into the table at ``output``.

    ``checkpoint`` must be a folder that survives restarts (a shared
    location on a cluster).  By default the query processes what is
    available and stops; pass ``processing_time`` to keep it running.
    """
    stream = usage_stream(tables, source, max_files_per_trigger)
    enriched = enriched_rows(tables, BILLING_USAGE, fact=stream)
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output)


def run_to_completion(tables: Tables, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain everything available under ``source`` and return the output table."""
    query = start_usage_enrichment(tables, source, output, checkpoint,
                                   max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return tables.spark.read.schema(enriched_schema(tables)).parquet(output)


def enriched_schema(tables: Tables):
    """Schema of the enriched usage rows."""
    return enriched_rows(tables, BILLING_USAGE).schema

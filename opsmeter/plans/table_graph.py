"""Tables as a graph: what depends on a table, and who reads and writes it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmeter.session import checkpointed, shared_dir
from opsmeter.sources.tables import Tables

TABLE = ["metastore_id", "table_full_name"]
_REACHED = "metastore_id string, table_full_name string, steps bigint"


def table_links(tables: Tables) -> DataFrame:
    """Each pair of tables of which one was written from the other, with the latest time."""
    source, target = F.col("source_table_full_name"), F.col("target_table_full_name")
    return (tables["table_lineage"].where(source != target)
            .groupBy("metastore_id", source.alias("source"), target.alias("target"))
            .agg(F.max("event_time").alias("event_time")))


def widest_source(links: DataFrame) -> str | None:
    """The source name with the most distinct targets; on a tie the smallest name."""
    top = (links.select("source", "target").distinct().groupBy("source").count()
           .orderBy(F.desc("count"), "source").first())
    return top.source if top else None


def downstream_tables(tables: Tables, start_table: str | None = None) -> DataFrame:
    """Every table that depends on ``start_table``, and over how many links at least.

    The name is taken in every metastore that has it; without one, the source
    that feeds most tables is taken.  The search goes one step at a time.  Each
    step's new tables are written to the shared folder and the next one reads
    them from there, so plans stay short on a chain of any length, and circles
    end by themselves.  ``last_event_time`` is when a table was last written from
    the start or from another table found.
    """
    links = checkpointed(table_links(tables))
    start = start_table if start_table is not None else widest_source(links)
    spark, path = tables.spark, shared_dir(tables.spark, "downstream")
    begun = (links.select("metastore_id", F.explode(F.array("source", "target")).alias("table_full_name"))
             .where(F.col("table_full_name") == F.lit(start)).distinct())
    begun.write.parquet(f"{path}/steps=0")
    steps = 0
    while True:
        reached = spark.read.schema(_REACHED).parquet(path)
        latest = reached.where(F.col("steps") == steps).select(
            "metastore_id", F.col("table_full_name").alias("source"))
        found = (links.join(latest, ["metastore_id", "source"], "left_semi")
                 .select("metastore_id", F.col("target").alias("table_full_name")).distinct()
                 .join(reached, TABLE, "left_anti"))
        steps += 1
        found.write.parquet(f"{path}/steps={steps}")
        if spark.read.schema(found.schema).parquet(f"{path}/steps={steps}").isEmpty():
            break
    reached = spark.read.schema(_REACHED).parquet(path)
    into = (links.join(reached.select("metastore_id", F.col("table_full_name").alias("source")),
                       ["metastore_id", "source"], "left_semi")
            .groupBy("metastore_id", F.col("target").alias("table_full_name"))
            .agg(F.max("event_time").alias("last_event_time")))
    return reached.where("steps > 0").join(into, TABLE).select(*TABLE, "steps", "last_event_time")


def table_usage_profile(tables: Tables) -> DataFrame:
    """Reads, writes, readers and writers of each table, and writes since it was last read.

    An event with a table on both sides counts as a read and as a write.  Rows
    that share an event id count once.
    """
    events = tables["table_lineage"].dropDuplicates(["event_id"])
    roles = F.array(
        F.struct(F.col("source_table_full_name").alias("table_full_name"), F.lit(True).alias("read")),
        F.struct(F.col("target_table_full_name").alias("table_full_name"), F.lit(False).alias("read")))
    seen = (events.select("metastore_id", "created_by", "event_time", F.inline(roles))
            .where(F.col("table_full_name").isNotNull()))
    last_read = (seen.where("read").groupBy(*TABLE).agg(F.max("event_time").alias("last_read")))
    read = F.col("read")
    since = ~read & (F.col("last_read").isNull() | (F.col("event_time") > F.col("last_read")))
    # A user's events on a table are summed up first; then users are counted.
    by_user = seen.join(last_read, TABLE, "left").groupBy(*TABLE, "created_by").agg(
        F.count_if(read).alias("reads"), F.count_if(~read).alias("writes"),
        F.max(F.when(read, F.col("event_time"))).alias("last_read_time"),
        F.max(F.when(~read, F.col("event_time"))).alias("last_write_time"),
        F.count_if(since).alias("writes_since_read"))
    named = F.col("created_by").isNotNull()
    return by_user.groupBy(*TABLE).agg(
        F.sum("reads").alias("reads"), F.sum("writes").alias("writes"),
        F.count_if(named & (F.col("reads") > 0)).alias("readers"),
        F.count_if(named & (F.col("writes") > 0)).alias("writers"),
        F.max("last_read_time").alias("last_read_time"),
        F.max("last_write_time").alias("last_write_time"),
        F.sum("writes_since_read").alias("writes_since_read"))

"""A table of whole job runs, kept current while their hourly periods arrive.

What is known of a run is stored once per day on which it has periods, in a
table partitioned by that day.  A batch of new periods rewrites only the days it
touches, so the work follows the news and not the history.  All stored figures
are maxima, minima and sets: merging a period a second time changes nothing, so
a batch that is repeated after a stop does no harm, and late periods count like
any other.  A run lasts a few days at most, so reading whole runs adds up a few
rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsmeter.functions.time import utc_date
from opsmeter.session import checkpointed
from opsmeter.streaming.files import file_stream

RUN = ["workspace_id", "job_id", "run_id"]
STORED = (
    "workspace_id string, job_id string, run_id string, period_starts array<timestamp>, "
    "last_time timestamp, last_state struct<period_start_time: timestamp, result_state: string>, "
    "run_duration_seconds bigint, period_day date")


def _from_periods(periods: DataFrame) -> DataFrame:
    """Each new period in the form in which a run's day is stored."""
    state = F.when(F.col("result_state").isNotNull(), F.struct("period_start_time", "result_state"))
    return periods.select(*RUN, F.array("period_start_time").alias("period_starts"),
                          F.col("period_end_time").alias("last_time"), state.alias("last_state"),
                          "run_duration_seconds", utc_date("period_start_time").alias("period_day"))


def _merged(rows: DataFrame) -> DataFrame:
    """One row per run and day."""
    # Repeats of a period go first, so that a set only ever holds a day of hourly periods.
    single = rows.select("*", F.explode("period_starts").alias("start")).groupBy(*RUN, "period_day", "start").agg(
        F.max("last_time").alias("last_time"), F.max("last_state").alias("last_state"),
        F.max("run_duration_seconds").alias("run_duration_seconds"))
    return single.groupBy(*RUN, "period_day").agg(
        F.sort_array(F.collect_list("start")).alias("period_starts"), F.max("last_time").alias("last_time"),
        F.max("last_state").alias("last_state"),
        F.max("run_duration_seconds").alias("run_duration_seconds"))


def stored_days(spark: SparkSession, target: str) -> DataFrame:
    """The stored table; empty before the first batch."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(target)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(target)


def merge_periods(periods: DataFrame, target: str) -> None:
    """Merge new periods into the days they belong to."""
    new = _from_periods(periods)
    days = [row.period_day for row in new.select("period_day").distinct().collect()]
    if days:
        old = stored_days(periods.sparkSession, target).where(F.col("period_day").isin(days))
        # The days are read before they are replaced.
        (checkpointed(_merged(old.unionByName(new))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period_day").parquet(target))


def start_live_runs(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                    max_files_per_trigger: int | None = None,
                    processing_time: str | None = None) -> StreamingQuery:
    """Start merging the periods that arrive at ``source`` into the table at ``target``.

    ``checkpoint`` must be a folder that survives restarts.  The query processes
    what is available and stops, unless ``processing_time`` keeps it running.
    """
    writer = (file_stream(spark, "job_run_timeline", source, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: merge_periods(batch, target)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()


def job_runs(spark: SparkSession, target: str) -> DataFrame:
    """One row per run: its periods, first start, last end, latest known state and duration."""
    return stored_days(spark, target).groupBy(*RUN).agg(
        F.sum(F.size("period_starts")).cast("bigint").alias("periods"),
        F.min(F.col("period_starts")[0]).alias("start_time"), F.max("last_time").alias("last_time"),
        F.max("last_state")["result_state"].alias("result_state"),
        F.max("run_duration_seconds").alias("run_duration_seconds"))

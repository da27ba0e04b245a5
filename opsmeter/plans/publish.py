"""Publish models as tables: their enriched rows, or a rollup of them.

Each selected model is written in turn as ``<model>_metrics`` and replaces
earlier output, so a rerun writes the same tables.  A failing model is reported
and the others still run; an unknown model name fails the whole run before
anything is written.  Column comments and display formats travel in the Parquet
schema as column metadata.  ``publish_rollup`` writes chosen measures by chosen
dimensions in the same way.

Command line::

    python -m opsmeter.plans.publish SOURCE_DIR TARGET_DIR [MODEL ...]

exits with status 1 when any model failed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from opsmeter.models import MODELS
from opsmeter.models import model as find_model
from opsmeter.plans.model import Field, Model, attach_edges, enriched_rows, metric_query
from opsmeter.sources.tables import Tables

# Published when no model is named; any other model can be named.
DEFAULT_MODELS = ("billing_usage", "job_run_timeline", "query_history", "table_lineage")

REPORT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("table_name", StringType()),
    StructField("status", StringType()), StructField("rows_written", LongType()),
])


# How the names of the files begin that a published table consists of.
OWN_FILES = ("part-", "_SUCCESS", ".part-", "._SUCCESS")


@dataclass(frozen=True)
class Counts:
    rows: int
    found: int | None


@dataclass(frozen=True)
class Published:
    model: str
    table_name: str
    status: str
    rows_written: int | None
    # Written rows whose workspace has a name, or whose entity was found; None where there is none.
    found_rows: int | None = None
    error: str | None = None


def select_models(only: Sequence[str] | None) -> list[str]:
    """Base names to publish; accepts ``billing_usage`` or ``billing_usage_metrics``."""
    if not only:
        return list(DEFAULT_MODELS)
    chosen = []
    for name in only:
        base = name[: -len("_metrics")] if name.endswith("_metrics") else name
        if base not in MODELS:
            raise ValueError(f"unknown model {name!r}; known: {', '.join(MODELS)}")
        if base not in chosen:
            chosen.append(base)
    return chosen


def _replaceable(spark: SparkSession, path: str, fmt: str) -> bool:
    """True when ``path`` does not exist, is empty, or holds just a table published here.

    A published table is a flat folder of part files whose schema carries each
    column's display name.  Anything else was put there by someone else.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return True
    if not files.getFileStatus(folder).isDirectory():
        return False
    entries = files.listStatus(folder)
    if not len(entries):
        return True
    if any(entry.isDirectory() or not entry.getPath().getName().startswith(OWN_FILES)
           for entry in entries):
        return False
    try:
        schema = spark.read.format(fmt).load(path).schema
    except AnalysisException:  # no part file that can be read
        return False
    return bool(schema.fields) and all("display_name" in f.metadata for f in schema.fields)


def write_table(frame: DataFrame, path: str, fmt: str = "parquet", found: str | None = None,
                uncounted: Sequence[str] = ()) -> Counts:
    """Write ``frame`` over an earlier table of this module, and count its rows on the way.

    ``found`` names a column whose non-NULL rows are counted too; the columns in
    ``uncounted`` serve only that and are not written.  A folder that this module
    did not write is never touched.
    """
    if not _replaceable(frame.sparkSession, path, fmt):
        raise FileExistsError(f"{path} holds data this job did not publish")
    seen = Observation()
    other = F.count(found) if found else F.max(F.lit(None).cast("long"))
    counted = frame.observe(seen, F.count(F.lit(1)).alias("rows"), other.alias("found"))
    counted.drop(*uncounted).write.mode("overwrite").format(fmt).save(path)
    return Counts(**seen.get)


def publish_models(tables: Tables, target: str, only: Sequence[str] | None = None,
                   fmt: str = "parquet") -> list[Published]:
    """Write each selected model's enriched rows under ``target``.

    A model's earlier output is replaced; a folder of the same name that this
    module did not write is never touched, and that model is reported failed.
    """
    def write(model: Model, path: str) -> Counts:
        rows = enriched_rows(tables, model)
        return write_table(rows, path, fmt, "workspace_name" if "workspace_name" in rows.columns else None)

    return _publish_each(select_models(only), target, write)


def _publish_each(models: Sequence[str], target: str,
                  write: Callable[[Model, str], Counts]) -> list[Published]:
    """Write one table per model under ``target``; one that fails does not stop the rest."""
    out = []
    for base in models:
        table_name = f"{base}_metrics"
        try:
            counts = write(find_model(base), f"{target.rstrip('/')}/{table_name}")
            out.append(Published(base, table_name, "OK", counts.rows, counts.found))
        except Exception as exc:
            out.append(Published(base, table_name, "FAILED", None, error=repr(exc)))
    return out


# The entity that each row of a resource model is about, by the edge that finds it.
RESOURCE_ENTITIES = {
    "job_task_run_timeline": "job", "pipeline_update_timeline": "ws", "node_timeline": "cluster",
    "instance_events": "cluster", "warehouse_events": "warehouse", "column_lineage": "query",
    "endpoint_usage": "served", "run_metrics_history": "run"}


def publish_resource_models(tables: Tables, target: str, only: Sequence[str],
                            fmt: str = "parquet") -> list[Published]:
    """Write every row of the chosen resource models with all columns and attributes in force.

    Like ``publish_models``, but each table has every column of its fact, and
    the count beside the rows is of those whose entity was found.  Attributes
    from a history that ``tables`` lacks are left out.
    """
    models = select_models(only)
    for base in models:
        if base not in RESOURCE_ENTITIES:
            raise ValueError(f"{base!r} is no resource model; known: {', '.join(RESOURCE_ENTITIES)}")

    def write(model: Model, path: str) -> Counts:
        fact = tables[model.fact]
        edges = [e.name for e in model.edges if e.size_table in tables.known]
        fields = {f.name: f for f in (*model.dimensions, *model.row_columns)
                  if f.needs and f.name not in fact.columns and set(f.needs) <= set(edges)}
        rows = attach_edges(tables, model, fact, {RESOURCE_ENTITIES[model.name],
                                                  *(e for f in fields.values() for e in f.needs)})
        entity = F.col(RESOURCE_ENTITIES[model.name]).alias("__entity")
        columns = [Field(c, f"`{c}`").column() for c in fact.columns]
        return write_table(rows.select(*columns, *[f.column() for f in fields.values()], entity),
                           path, fmt, "__entity", ["__entity"])

    return _publish_each(models, target, write)


def publish_rollup(tables: Tables, model: str, dimensions: Sequence[str], measures: Sequence[str],
                   target: str, where: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``measures`` of a model by ``dimensions`` as the table ``target``, and return it.

    ``where`` may name any dimension of the model, shown or not.  A rerun leaves
    the same table; its columns keep their comments and display formats.
    """
    rollup = metric_query(tables, find_model(model), dimensions, measures, where=where)
    write_table(rollup, target, fmt)
    return tables.spark.read.format(fmt).load(target)


def report(spark: SparkSession, results: Sequence[Published], found: str | None = None) -> DataFrame:
    """One status row per published model; ``found`` names a column for the rows found."""
    schema = StructType([*REPORT_SCHEMA, *([StructField(found, LongType())] if found else [])])
    return spark.createDataFrame(
        [(r.model, r.table_name, r.status, r.rows_written, r.found_rows)[:len(schema)] for r in results],
        schema)


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print(__doc__)
        return 2
    from opsmeter.session import create_session

    spark = create_session("opsmeter-publish")
    results = publish_models(Tables.from_dir(spark, args[0]), args[1], args[2:] or None)
    for r in results:
        print(f"{r.model}\t{r.table_name}\t{r.status}\t{r.rows_written}\t{r.error or ''}")
    return 1 if any(r.status != "OK" for r in results) else 0


if __name__ == "__main__":
    sys.exit(main())

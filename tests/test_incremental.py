"""Daily cost upsert, streaming enrichment and publishing."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from opsmeter import Tables, jobs
from opsmeter.plans import daily_cost, publish
from opsmeter.plans.reference import reference_sql
from opsmeter.sources.schemas import schema_of
from opsmeter.streaming.usage_enrichment import run_to_completion
from tests.compare import assert_same


def scratch() -> str:
    return tempfile.mkdtemp(prefix="opsmeter-test-")


def usage_rows(base: list, **changes) -> list:
    row = dict(base)
    row.update(changes)
    return row


@pytest.fixture(scope="module")
def small_usage(spark, sf001):
    """Usage rows (made up for the test) over three ingestion days.

    Includes a late row for an earlier usage date, an exact repeat, a NULL
    quantity and a retraction with negative quantity.
    """
    real = Tables.from_dir(spark, sf001)["billing_usage"].limit(1).collect()[0].asDict()
    d = dt.date
    specs = [
        # record, usage_date, ingestion_date, workspace, sku, quantity
        ("r1", d(2026, 7, 1), d(2026, 7, 1), "w1", "ENTERPRISE_JOBS_COMPUTE", "1.5"),
        ("r2", d(2026, 7, 1), d(2026, 7, 1), "w1", "ENTERPRISE_JOBS_COMPUTE", "2.0"),
        ("r2", d(2026, 7, 1), d(2026, 7, 1), "w1", "ENTERPRISE_JOBS_COMPUTE", "2.0"),
        ("r3", d(2026, 7, 2), d(2026, 7, 2), "w2", "ENTERPRISE_SQL_PRO_COMPUTE", None),
        ("r4", d(2026, 7, 1), d(2026, 7, 3), "w1", "ENTERPRISE_JOBS_COMPUTE", "0.5"),
        ("r5", d(2026, 7, 2), d(2026, 7, 3), "w2", "ENTERPRISE_SQL_PRO_COMPUTE", "-1.25"),
        ("r6", d(2026, 7, 3), d(2026, 7, 3), "w3", "NO_SUCH_SKU", "3.0"),
    ]
    rows = []
    for rid, ud, ing, ws, sku, q in specs:
        start = dt.datetime(ud.year, ud.month, ud.day, 10, tzinfo=dt.timezone.utc)
        rows.append(usage_rows(real, record_id=rid, usage_date=ud, ingestion_date=ing,
                               workspace_id=ws, sku_name=sku, usage_start_time=start,
                               usage_quantity=None if q is None else Decimal(q)))
    return spark.createDataFrame(rows, schema_of("billing_usage"))


def recompute(tables: Tables):
    full = daily_cost.batch_totals(tables, tables["billing_usage"])
    return Counter(tuple(r) for r in full.select(*daily_cost.KEY, *daily_cost.MEASURES)
                   .collect())


def test_upsert_equals_full_recomputation_and_reruns_are_noops(spark, sf001, small_usage):
    tables = Tables.from_dir(spark, sf001).with_tables(billing_usage=small_usage)
    target = scratch() + "/daily_cost"
    days = daily_cost.ingestion_dates(tables)
    assert days == [dt.date(2026, 7, 1), dt.date(2026, 7, 2), dt.date(2026, 7, 3)]

    daily_cost.run_upsert(tables, target, days[:1])
    first = {(r.usage_date, r.workspace_id): r.usage_records
             for r in daily_cost.published(tables, target).collect()}
    assert first == {(dt.date(2026, 7, 1), "w1"): 3}

    out = daily_cost.run_upsert(tables, target, days)  # day one again, then the rest
    got = Counter(tuple(r) for r in out.collect())
    assert got == recompute(tables)
    late = {r.usage_date: r.usage_records for r in out.collect() if r.workspace_id == "w1"}
    assert late == {dt.date(2026, 7, 1): 4}  # the late row updated its usage date

    daily_cost.run_upsert(tables, target, days[1:2])  # a finished batch, rerun
    assert Counter(tuple(r) for r in daily_cost.published(tables, target).collect()) == got

    daily = scratch() + "/daily_cost"  # the daily job, one run per day
    for day in days + days[:2]:
        daily_cost.merge_batch(tables, daily, day)
    assert Counter(tuple(r) for r in daily_cost.published(tables, daily).collect()) == got


def test_upsert_on_real_batches_matches_reference(spark, sf0001):
    out = jobs.daily_cost_upsert(spark, sf0001, target=scratch() + "/daily_cost")
    assert_same(out, reference_sql("daily_cost_upsert"), sf0001)


def test_stream_survives_restart_without_loss_or_repeat(spark, sf001):
    tables = Tables.from_dir(spark, sf001)
    work = scratch()
    src = f"{work}/landing"
    usage = tables["billing_usage"]
    parts = usage.withColumn("__part", F.pmod(F.xxhash64("record_id", "usage_start_time"),
                                              F.lit(4)))
    # Land two slices, drain, then land the rest and resume from the checkpoint.
    for k in (0, 1):
        parts.where(F.col("__part") == k).drop("__part").write.parquet(f"{src}/slice={k}")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    run_to_completion(tables, src, out, ckpt, max_files_per_trigger=1)
    for k in (2, 3):
        parts.where(F.col("__part") == k).drop("__part").write.parquet(f"{src}/slice={k}")
    run_to_completion(tables, src, out, ckpt, max_files_per_trigger=1)
    result = run_to_completion(tables, src, out, ckpt)  # nothing new: no change
    expected = jobs.billing_usage_enriched(spark, sf001)
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, expected.collect()))


def test_publish_reports_status_and_keeps_metadata(spark, sf001):
    tables = Tables.from_dir(spark, sf001)
    target = scratch()
    with pytest.raises(ValueError):
        publish.publish_models(tables, target, ["billing_usage", "no_such_model"])
    assert not list(Path(target).iterdir())  # nothing written before the failure

    broken = tables.with_tables(query_history=tables["workspaces"])  # wrong table
    results = publish.publish_models(broken, target,
                                     ["job_run_timeline_metrics", "query_history"])
    status = {r.model: (r.status, r.rows_written) for r in results}
    assert status["job_run_timeline"] == ("OK", tables["job_run_timeline"].count())
    assert status["query_history"][0] == "FAILED"

    again = publish.publish_models(tables, target, ["job_run_timeline"])
    assert again[0].rows_written == status["job_run_timeline"][1]  # rerun replaces
    written = spark.read.parquet(f"{target}/job_run_timeline_metrics")
    assert written.schema["workspace_name"].metadata["comment"]


def test_publish_command_exits_non_zero_on_failure(spark, sf001):
    assert publish.main([sf001, scratch(), "billing_usage"]) == 0
    assert publish.main([scratch(), scratch(), "billing_usage"]) == 1


def test_jobs_never_replace_folders_they_did_not_write(spark, sf001):
    tables = Tables.from_dir(spark, sf001)
    target = scratch()
    foreign = f"{target}/billing_usage_metrics"
    spark.range(3).write.parquet(foreign)  # someone else's table at the same name
    result = publish.publish_models(tables, target, ["billing_usage", "job_run_timeline"])
    status = {r.model: r.status for r in result}
    assert status == {"billing_usage": "FAILED", "job_run_timeline": "OK"}
    assert spark.read.parquet(foreign).count() == 3

    with pytest.raises(FileExistsError):
        daily_cost.merge_batch(tables, foreign, dt.date(2026, 7, 1))
    assert spark.read.parquet(foreign).count() == 3

"""The table of job runs is the same however its periods arrive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsmeter.plans.reference import reference_sql
from opsmeter.streaming.live_runs import job_runs, merge_periods, start_live_runs
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batches_in_any_order_and_repeated(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{base}/job_run_timeline.parquet")
    parts = [rows.where(F.pmod(F.xxhash64("run_id", "period_start_time"), F.lit(3)) == i) for i in (2, 0, 1, 0)]
    for part in parts:
        merge_periods(part, str(tmp_path / "runs"))
    assert_same(job_runs(spark, str(tmp_path / "runs")), reference_sql("live_job_runs"), base)


def test_stream_resumes_after_a_stop(spark, sf0001, tmp_path):
    landing, target = tmp_path / "landing", str(tmp_path / "runs")
    rows = spark.read.parquet(f"{sf0001}/job_run_timeline.parquet")
    cut = dt.datetime(2026, 7, 15)
    for part in (rows.where(F.col("period_start_time") >= cut), rows.where(F.col("period_start_time") < cut)):
        part.write.mode("append").parquet(str(landing))
        start_live_runs(spark, str(landing), target, str(tmp_path / "checkpoint"),
                        max_files_per_trigger=1).awaitTermination()
    assert_same(job_runs(spark, target), reference_sql("live_job_runs"), sf0001)

"""Size bounds of broadcasts, batch order of the upsert, safe replacement, filters by name."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsmeter import Tables, jobs
from opsmeter.models import model as find_model
from opsmeter.models.billing import BILLING_USAGE
from opsmeter.models.events import AUDIT
from opsmeter.plans import daily_cost, publish
from opsmeter.plans.model import enriched_rows, metric_query
from opsmeter.sources.tables import BROADCAST_MAX_BYTES_CONF, BROADCAST_MAX_ROWS_CONF


def test_size_answers_belong_to_the_frame_checked(spark, sf001):
    tables = Tables.from_dir(spark, sf001)
    small = tables.with_tables(clusters=tables["clusters"].limit(3))
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "10")
    try:
        assert small.fits_broadcast("clusters")
        assert not tables.fits_broadcast("clusters")
        assert not small.with_tables(clusters=tables["clusters"]).fits_broadcast("clusters")
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)


def test_few_wide_rows_are_not_broadcast(spark, sf001):
    wide = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    tables = Tables.from_dir(spark, sf001).with_tables(wide=wide)
    spark.conf.set(BROADCAST_MAX_BYTES_CONF, "5000")
    try:
        assert not tables.fits_broadcast("wide")
    finally:
        spark.conf.unset(BROADCAST_MAX_BYTES_CONF)
    assert tables.fits_broadcast("wide")


def test_batches_merge_in_any_order(spark, sf001, tmp_path):
    tables = Tables.from_dir(spark, sf001)
    days = [dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)]
    for name, order in (("up", days), ("down", days[::-1] + days[:1])):
        for day in order:
            daily_cost.merge_batch(tables, str(tmp_path / name), day)
    up, down = (sorted(map(str, daily_cost.published(tables, str(tmp_path / name)).collect()))
                for name in ("up", "down"))
    assert up == down
    records = tables["billing_usage"].where(F.col("ingestion_date").isin(days)).count()
    merged = daily_cost.published(tables, str(tmp_path / "down"))
    assert merged.agg(F.sum("usage_records")).first()[0] == records


@pytest.mark.parametrize("kind", ["nested", "text", "mixed"])
def test_publishing_leaves_foreign_folders_alone(spark, sf001, tmp_path, kind):
    folder = tmp_path / "job_run_timeline_metrics"
    if kind == "mixed":
        publish.publish_models(Tables.from_dir(spark, sf001), str(tmp_path), ["job_run_timeline"])
        spark.range(3).write.parquet(str(folder / "theirs"))
    elif kind == "nested":
        spark.range(3).write.parquet(str(folder / "theirs"))
    else:
        folder.mkdir()
        (folder / "notes.txt").write_text("made up for the test")
    before = sorted(map(str, folder.rglob("*")))
    result = publish.publish_models(Tables.from_dir(spark, sf001), str(tmp_path), ["job_run_timeline"])
    assert result[0].status == "FAILED"
    assert sorted(map(str, folder.rglob("*"))) == before


def test_filters_name_any_dimension(spark, sf001):
    tables = Tables.from_dir(spark, sf001)
    by = metric_query(tables, BILLING_USAGE, ["warehouse_size", "usage_month"], ["usage_records"])
    row = by.where("warehouse_size IS NOT NULL").first()
    found = metric_query(
        tables, BILLING_USAGE, [], ["usage_records"],
        where=f"warehouse_size = '{row.warehouse_size}' AND usage_month = DATE'{row.usage_month}'")
    assert found.first()[0] == row.usage_records
    plan = metric_query(tables, BILLING_USAGE, [], ["usage_records"],
                        where="usage_date >= DATE'2026-08-25' AND billing_origin_product = 'SQL'")
    assert "GreaterThanOrEqual(usage_date" in plan._jdf.queryExecution().toString()


def test_models_without_row_columns_show_the_whole_fact(spark, sf001):
    tables = Tables.from_dir(spark, sf001)
    workspace = tables["workspaces"].where("workspace_name IS NOT NULL").first()
    fact = spark.createDataFrame([(workspace.workspace_id, "svc"), ("gone", None)],
                                 "workspace_id string, service_name string")
    rows = {row.workspace_id: row for row in enriched_rows(tables, AUDIT, fact=fact).collect()}
    assert rows[workspace.workspace_id].workspace_name == workspace.workspace_name
    assert rows["gone"].workspace_name is None and rows["gone"].service_name is None


def test_task_runs_show_task_attributes(spark, sf001):
    rows = jobs.job_task_run_timeline_metrics(spark, sf001)
    periods = Tables.from_dir(spark, sf001)[find_model("job_task_run_timeline").fact].count()
    assert rows.agg(F.sum("task_run_periods")).first()[0] == periods
    assert rows.where("task_timeout_seconds IS NOT NULL").count() > 0

"""The metric engine on small hand-built tables (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from opsmeter import Tables
from opsmeter.models import BILLING_USAGE, RUN_METRICS_HISTORY, model
from opsmeter.plans.model import enriched_rows, is_additive, metric_query, reaggregate

T = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def training_tables(spark):
    metrics = spark.createDataFrame([
        ("w1", "r1", "e1", "loss", T, 0.5, 1),
        ("w1", "r1", "e1", "loss", T, 0.5, 1),          # repeated point
        ("w1", "r2", None, "acc", T, 0.9, 1),            # run names its experiment only
        ("w1", "r9", "e1", "loss", T, 0.1, 1),           # run unknown
        ("w2", "r1", "e1", "loss", T, 0.3, 1),           # same run id, other workspace
        ("w1", None, None, "loss", T, None, 2),          # no run at all
    ], "workspace_id string, run_id string, experiment_id string, metric_name string, "
       "metric_time timestamp, metric_value double, step bigint")
    runs = spark.createDataFrame([
        ("w1", "r1", "e1", "first", "FINISHED", "ana"),
        ("w1", "r2", "e2", "second", "FAILED", "bo"),
    ], "workspace_id string, run_id string, experiment_id string, run_name string, "
       "status string, created_by string")
    experiments = spark.createDataFrame([("w1", "e1", "exp one"), ("w1", "e2", "exp two")],
                                        "workspace_id string, experiment_id string, name string")
    workspaces = spark.createDataFrame([("w1", "a", "ws one", "u", T, "RUNNING")],
                                       "workspace_id string, account_id string, "
                                       "workspace_name string, workspace_url string, "
                                       "create_time timestamp, status string")
    empty = {}
    return Tables(spark, lambda name: empty[name], {
        "run_metrics_history": metrics, "runs_latest": runs,
        "experiments_latest": experiments, "workspaces": workspaces})


def test_nested_snapshot_edge_reaches_the_runs_experiment(training_tables):
    out = metric_query(training_tables, RUN_METRICS_HISTORY,
                       ["run_id", "workspace_id", "run_experiment_name", "experiment_name"],
                       ["metric_datapoints", "avg_metric_value"])
    got = {(r.workspace_id, r.run_id): (r.run_experiment_name, r.experiment_name,
                                        r.metric_datapoints) for r in out.collect()}
    assert got == {
        ("w1", "r1"): ("exp one", "exp one", 2),
        ("w1", "r2"): ("exp two", None, 1),
        ("w1", "r9"): (None, "exp one", 1),
        ("w2", "r1"): (None, None, 1),
        ("w1", None): (None, None, 1),
    }


def test_no_dimensions_gives_one_total_row_and_rows_are_kept(training_tables):
    total = metric_query(training_tables, RUN_METRICS_HISTORY, [],
                         ["metric_datapoints", "distinct_runs", "distinct_experiments"])
    assert [tuple(r) for r in total.collect()] == [(6, 3, 1)]
    rows = enriched_rows(training_tables, RUN_METRICS_HISTORY)
    assert rows.count() == 6


def test_fields_carry_comment_and_format(training_tables):
    out = metric_query(training_tables, RUN_METRICS_HISTORY, ["metric_date"],
                       ["avg_metric_value"])
    meta = out.schema["avg_metric_value"].metadata
    assert meta["display_name"] == "Avg Metric Value" and meta["format"] == "number:4"
    assert out.schema["metric_date"].metadata["format"].startswith("date:")


def test_reaggregate_refuses_non_additive_measures(training_tables):
    by_metric = metric_query(training_tables, RUN_METRICS_HISTORY, ["metric_name"],
                             ["metric_datapoints", "avg_metric_value"])
    assert reaggregate(by_metric, RUN_METRICS_HISTORY,
                       ["metric_datapoints"]).collect()[0][0] == 6
    with pytest.raises(ValueError):
        reaggregate(by_metric, RUN_METRICS_HISTORY, ["avg_metric_value"])
    assert is_additive(BILLING_USAGE.measure("list_cost_usd"))
    assert not is_additive(BILLING_USAGE.measure("distinct_skus"))


def test_unknown_names_fail_early(training_tables):
    with pytest.raises(KeyError):
        metric_query(training_tables, RUN_METRICS_HISTORY, ["no_such_dim"],
                     ["metric_datapoints"])
    with pytest.raises(KeyError):
        model("no_such_model")
    assert model("billing_usage_metrics") is BILLING_USAGE


def test_query_command_writes_the_metric_result(spark, sf001, tmp_path):
    from opsmeter.plans import query

    out = str(tmp_path / "cost")
    assert query.main([sf001, "billing_usage_metrics", "--dimensions",
                       "billing_origin_product", "--measures", "usage_records,list_cost_usd",
                       "--order=-list_cost_usd", "--output", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["billing_origin_product", "usage_records", "list_cost_usd"]
    total = got.agg({"usage_records": "sum"}).collect()[0][0]
    assert total == spark.read.parquet(f"{sf001}/billing_usage.parquet").count()


def test_reconcile_counts_through_a_nested_edge(training_tables):
    from opsmeter.plans.checks import reconcile_counts

    r = reconcile_counts(training_tables, RUN_METRICS_HISTORY, "run_experiment_name",
                         "metric_datapoints", "metric_time", "2026-07-01",
                         "2026-07-02").collect()[0]
    assert (r.fact_rows, r.model_rows, r.grouped_sum, r.consistent) == (6, 6, 6, True)
    empty = reconcile_counts(training_tables, RUN_METRICS_HISTORY, "run_name",
                             "metric_datapoints", "metric_time", "2025-01-01",
                             "2025-01-02").collect()[0]
    assert (empty.fact_rows, empty.model_rows, empty.grouped_sum) == (0, 0, 0)

"""Node and ingestion models on rows written by hand: attributes in force, and measures."""

from __future__ import annotations

import datetime as dt

import pytest

from opsmeter import Tables
from opsmeter.models import model as find_model
from opsmeter.plans.model import enriched_rows, metric_query
from tests.test_graphs import at, frame


@pytest.fixture(scope="module")
def tables(spark):
    cluster = dict(account_id="a", workspace_id="w", cluster_id="c", worker_instance_pool_id="p")
    pool = dict(account_id="a", workspace_id="w", instance_pool_id="p", node_type="large")
    node = dict(account_id="a", workspace_id="w", cluster_id="c", instance_id="i", driver=False)
    update = dict(account_id="a", workspace_id="w", pipeline_id="l", update_id="u")
    pipeline = ("account_id string, workspace_id string, pipeline_id string, name string, "
                "pipeline_type string, change_time timestamp, version_seq bigint")
    return Tables.from_dir(spark, "/nowhere").with_tables(
        workspaces=frame(spark, "workspaces", [{"workspace_id": "w", "workspace_name": "W"}]),
        node_types=frame(spark, "node_types", [
            dict(account_id="a", node_type="small", core_count=4, memory_mb=16, gpu_count=0),
            dict(account_id="a", node_type="large", core_count=32, memory_mb=128, gpu_count=1)]),
        instance_pools=frame(spark, "instance_pools", [
            {**pool, "instance_pool_name": "old pool", "change_time": at(0), "version_seq": 1},
            {**pool, "instance_pool_name": "new pool", "change_time": at(3), "version_seq": 2}]),
        clusters=frame(spark, "clusters", [
            {**cluster, "cluster_name": "first", "change_time": at(1), "version_seq": 1},
            {**cluster, "cluster_name": "second", "change_time": at(4), "version_seq": 2}]),
        node_timeline=frame(spark, "node_timeline", [
            {**node, "start_time": at(0), "node_type": "small", "cpu_user_percent": 10.0},
            {**node, "start_time": at(3.5), "node_type": "small", "cpu_user_percent": 20.0},
            {**node, "start_time": at(4), "node_type": "large", "cpu_user_percent": None},
            {**node, "start_time": at(4), "node_type": "unknown", "cpu_user_percent": 60.0}]),
        pipeline_update_timeline=frame(spark, "pipeline_update_timeline", [
            {**update, "period_start_time": at(1)},
            {**update, "period_start_time": at(2), "result_state": "FAILED"}]),
        pipelines=spark.createDataFrame(
            [("a", "w", "l", "before", "ETL", at(0), 1), ("a", "w", "l", "after", "ETL", at(2), 2)], pipeline))


def test_nodes_have_the_cluster_in_force_and_the_pool_of_its_change(tables):
    rows = enriched_rows(tables, find_model("node_timeline"),
                         ["start_time", "node_type", "workspace_name", "cluster_name", "worker_pool_name",
                          "worker_pool_core_count", "node_core_count", "node_memory_mb"]).collect()
    hours = [((r.start_time.astimezone(dt.timezone.utc) - at(0)).total_seconds() / 3600, *r[1:]) for r in rows]
    assert sorted(hours, key=str) == [
        (0.0, "small", "W", None, None, None, 4, 16),
        # The pool was renamed at 3, but this cluster version dates from 1.
        (3.5, "small", "W", "first", "old pool", 32, 4, 16),
        (4.0, "large", "W", "second", "new pool", 32, 32, 128),
        (4.0, "unknown", "W", "second", "new pool", 32, None, None)]


def test_node_measures(tables):
    found = metric_query(tables, find_model("node_timeline"), ["cluster_name"],
                         ["node_minutes", "avg_cpu_user_pct", "total_vcpu_cores"]).collect()
    assert {r.cluster_name: tuple(r)[1:] for r in found} == {
        None: (1, 10.0, 4), "first": (1, 20.0, 4), "second": (2, 60.0, 32)}


def test_updates_have_the_definition_in_force(tables):
    rows = enriched_rows(tables, find_model("pipeline_update_timeline"), ["result_state", "pipeline_name"]).collect()
    assert sorted(map(tuple, rows), key=str) == [("FAILED", "after"), (None, "before")]

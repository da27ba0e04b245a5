"""Task chains, table graphs and cost shares against brute force on random data made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from opsmeter import Tables
from opsmeter.plans.cost_attribution import shared_cost
from opsmeter.plans.relationships import checked_edges, edge_profile
from opsmeter.plans.table_graph import downstream_tables, table_usage_profile
from opsmeter.plans.task_runs import job_run_critical_path, longest_chain
from opsmeter.models import model as find_model
from opsmeter.sources.schemas import schema_of

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def every_chain(seconds, waits_for):
    """Longest total by walking all chains; None once a chain meets itself."""
    best = 0

    def walk(task, seen, total):
        nonlocal best
        if task in seen:
            raise RecursionError
        best = max(best, total + seconds[task])
        for other in waits_for.get(task) or ():
            if other in seconds:
                walk(other, seen | {task}, total + seconds[task])

    try:
        for task in seconds:
            walk(task, frozenset(), 0)
    except RecursionError:
        return None
    return best


def test_longest_chain_matches_every_chain():
    draw = random.Random(3)
    circles = 0
    for _ in range(400):
        names = [f"t{i}" for i in range(draw.randint(1, 7))]
        seconds = {name: draw.randint(0, 9) for name in names}
        waits = {name: draw.choice([None, draw.choices([*names, "gone"], k=draw.randint(0, 2))])
                 for name in names}
        expected = every_chain(seconds, waits)
        circles += expected is None
        assert longest_chain(seconds, waits) == expected, (seconds, waits)
    assert circles > 20


def frame(spark, name, rows):
    """Rows given by some columns only; the others are NULL."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_critical_path_uses_the_definition_in_force_and_sums_retries(spark):
    task = dict(workspace_id="w", job_id="j", change_time=at(-1), version_seq=1)
    tasks = frame(spark, "job_tasks", [
        {**task, "task_key": "a", "depends_on_keys": []},
        {**task, "task_key": "b", "depends_on_keys": ["a"]},
        {**task, "task_key": "b", "depends_on_keys": [], "change_time": at(5), "version_seq": 2},
        {**task, "task_key": "c", "depends_on_keys": ["b", "never ran"]}])
    run = dict(workspace_id="w", job_id="j", job_run_id="r1")
    periods = [
        {**run, "run_id": "1", "task_key": "a", "period_start_time": at(0), "execution_duration_seconds": 10},
        {**run, "run_id": "1", "task_key": "a", "period_start_time": at(0), "execution_duration_seconds": 10},
        {**run, "run_id": "2", "task_key": "a", "period_start_time": at(1), "execution_duration_seconds": 10},
        {**run, "run_id": "3", "task_key": "b", "period_start_time": at(2), "execution_duration_seconds": 5},
        {**run, "run_id": "4", "task_key": "c", "period_start_time": at(3)},
        {**run, "job_run_id": "r2", "run_id": "5", "task_key": "a", "period_start_time": at(6),
         "execution_duration_seconds": 7},
        {**run, "job_run_id": "r2", "run_id": "6", "task_key": "b", "period_start_time": at(6),
         "execution_duration_seconds": 8}]
    tables = Tables.from_dir(spark, "/nowhere").with_tables(
        job_tasks=tasks, job_task_run_timeline=frame(spark, "job_task_run_timeline", periods))
    assert sorted(tuple(r)[2:] for r in job_run_critical_path(tables).collect()) == [
        ("r1", 3, 25, 25), ("r2", 2, 15, 8)]


def lineage(spark, links):
    return frame(spark, "table_lineage", [
        {"metastore_id": m, "source_table_full_name": s, "target_table_full_name": t, "event_time": at(h),
         "event_id": str(i), "created_by": "u"} for i, (m, s, t, h) in enumerate(links)])


def brute_downstream(links, start):
    out = []
    for store in {m for m, *_ in links}:
        edges = [(s, t, h) for m, s, t, h in links if m == store and s and t and s != t]
        steps, front = {start: 0}, {start}
        while front:
            front = {t for s, t, _ in edges if s in front} - set(steps)
            steps |= dict.fromkeys(front, max(steps.values()) + 1)
        if any(start in (s, t) for s, t, _ in edges):
            out += [(store, table, step, max(h for s, t, h in edges if t == table and s in steps))
                    for table, step in steps.items() if step]
    return sorted(out)


def test_downstream_tables_on_random_graphs_with_circles(spark):
    draw = random.Random(5)
    for size in (6, 14):
        names = [f"c.s.t{i}" for i in range(size)]
        links = [(draw.choice("mn"), draw.choice([None, *names]), draw.choice([None, *names]), draw.randint(0, 99))
                 for _ in range(2 * size)]
        tables = Tables.from_dir(spark, "/nowhere").with_tables(table_lineage=lineage(spark, links))
        found = sorted((r.metastore_id, r.table_full_name, r.steps,
                        round((r.last_event_time.astimezone(dt.timezone.utc) - T0).total_seconds() / 3600))
                       for r in downstream_tables(tables, names[0]).collect())
        assert found == brute_downstream(links, names[0])


def test_downstream_tables_on_a_long_chain_and_an_unknown_table(spark):
    links = [("m", f"t{i}", f"t{i + 1}", i) for i in range(25)]
    tables = Tables.from_dir(spark, "/nowhere").with_tables(table_lineage=lineage(spark, links))
    assert downstream_tables(tables, "t0").agg({"steps": "max"}).first()[0] == 25
    assert downstream_tables(tables, "no such table").count() == 0
    empty = tables.with_tables(table_lineage=lineage(spark, []))
    assert downstream_tables(empty).count() == 0 and table_usage_profile(empty).count() == 0


def test_cost_shares_match_all_pairs_and_add_up(spark):
    draw, hour = random.Random(9), 3_600_000_000
    usage = [("k" if i % 4 else "idle", b := draw.randint(0, 40) * hour // 8, b + draw.randint(0, 30) * hour // 10,
              float(draw.randint(-3, 20))) for i in range(60)]
    usage = list({row[:3]: row for row in usage}.values())
    work = [("k", str(i), b := draw.randint(0, 50) * hour // 9, b + draw.randint(-1, 60) * hour // 7) for i in range(80)]
    expected: dict = defaultdict(float)
    for key, begin, end, cost in usage:
        overlap = {w: min(end, e) - max(begin, b) for k, w, b, e in work if k == key and min(end, e) > max(begin, b)}
        for name, part in (overlap or {None: 1}).items():
            expected[key, name] += cost * part / sum((overlap or {None: 1}).values())
    shares = shared_cost(spark.createDataFrame(usage, "key string, begin long, end long, cost double"),
                         spark.createDataFrame(work, "key string, work_id string, begin long, end long"), ["key"])
    found: dict = defaultdict(float)
    for r in shares.collect():
        found[r.key, r.work_id] += r.cost
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-9 for k in expected)
    assert abs(sum(found.values()) - sum(cost for *_, cost in usage)) < 1e-9


@pytest.mark.parametrize("copies", [1, 3000])
def test_edge_profile_counts_a_heavily_repeated_key_without_pairs(spark, copies):
    """3,000 copies on both sides would make nine million pairs."""
    model = find_model("query_history")
    tables = Tables.from_dir(spark, "/nowhere").with_tables(
        query_history=frame(spark, "query_history", [{"workspace_id": "w", "start_time": at(0)}] * copies
                            + [{"workspace_id": "x"}, {"workspace_id": None}]),
        workspaces=frame(spark, "workspaces", [{"workspace_id": "w"}] * copies + [{"workspace_id": None}]))
    row = edge_profile(tables, checked_edges(model, ["ws"])).first()
    assert tuple(row)[1:] == (copies + 2, copies, copies, copies if copies > 1 else 0, copies, copies)

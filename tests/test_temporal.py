"""Version windows, as-of lookups and interval segments on small hand-built rows.

Each result is checked against a brute-force Python statement of the rule.
The rows include the awkward cases: exact repeats, tied change times, a fact
before the first version, NULL keys and times, gaps and overlapping prices.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from opsmeter.operators.joins import lookup_join
from opsmeter.operators.temporal import (effective_segments, latest_versions,
                                         validity_windows)

T0 = dt.datetime(2026, 1, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


HISTORY = [
    # ws, id, change_time, version_seq, name
    ("w1", "a", at(0), 1, "a-v1"),
    ("w1", "a", at(0), 1, "a-v1"),      # exact repeat
    ("w1", "a", at(5), 2, "a-v2"),
    ("w1", "a", at(5), 3, "a-v3"),      # tied change time, later version wins
    ("w1", "a", at(9), 4, "a-v4"),
    ("w2", "a", at(2), 5, "other-ws"),  # same id in another workspace
    ("w1", "b", at(3), 6, "b-v1"),
]
HISTORY_SCHEMA = "workspace_id string, entity_id string, change_time timestamp, " \
                 "version_seq bigint, name string"

FACTS = [
    ("w1", "a", at(-1)), ("w1", "a", at(0)), ("w1", "a", at(4.9)), ("w1", "a", at(5)),
    ("w1", "a", at(7)), ("w1", "a", at(9)), ("w1", "a", at(100)), ("w2", "a", at(3)),
    ("w1", "b", at(2)), ("w1", "b", at(3)), ("w1", None, at(3)), ("w1", "a", None),
    ("w1", "a", at(7)),  # repeated fact row
    ("w9", "a", at(7)),
]
FACT_SCHEMA = "workspace_id string, entity_id string, t timestamp"


def brute_in_force(ws, eid, t):
    if eid is None or t is None:
        return None
    cands = [h for h in HISTORY if h[0] == ws and h[1] == eid and h[2] <= t]
    if not cands:
        return None
    return max(cands, key=lambda h: (h[2], h[3]))[4]


def test_validity_windows_drop_copies_and_tie(spark):
    h = spark.createDataFrame(HISTORY, HISTORY_SCHEMA)
    rows = validity_windows(h, ["workspace_id", "entity_id"]).collect()
    got = {(r.workspace_id, r.entity_id, r.version_seq): (r.valid_from, r.valid_to)
           for r in rows}
    assert len(rows) == 6  # the repeat appears once
    assert got[("w1", "a", 1)] == (at(0), at(5))
    assert got[("w1", "a", 2)] == (at(5), at(5))  # tied earlier version: empty window
    assert got[("w1", "a", 3)] == (at(5), at(9))
    assert got[("w1", "a", 4)] == (at(9), None)


def test_point_in_time_lookup_matches_brute_force(spark):
    h = validity_windows(spark.createDataFrame(HISTORY, HISTORY_SCHEMA),
                         ["workspace_id", "entity_id"])
    f = spark.createDataFrame(FACTS, FACT_SCHEMA)
    for broadcast in (True, False):
        out = lookup_join(f, h, name="v", fact_keys=[F.col("workspace_id"),
                                                     F.col("entity_id")],
                          dim_keys=["workspace_id", "entity_id"], payload=F.col("name"),
                          at=F.col("t"), broadcast=broadcast)
        got = Counter((r.workspace_id, r.entity_id, r.t, r.v) for r in out.collect())
        want = Counter((w, e, t, brute_in_force(w, e, t)) for w, e, t in FACTS)
        assert got == want


def test_scope_keeps_out_of_scope_rows_unmatched(spark):
    h = validity_windows(spark.createDataFrame(HISTORY, HISTORY_SCHEMA),
                         ["workspace_id", "entity_id"])
    f = spark.createDataFrame([("w1", "a", at(7), "JOBS"), ("w1", "a", at(7), "SQL")],
                              FACT_SCHEMA + ", product string")
    out = lookup_join(f, h, name="v", fact_keys=[F.col("workspace_id"), F.col("entity_id")],
                      dim_keys=["workspace_id", "entity_id"], payload=F.col("name"),
                      at=F.col("t"), scope=F.col("product") == "JOBS")
    got = {r.product: r.v for r in out.collect()}
    assert got == {"JOBS": "a-v3", "SQL": None}


PRICES = [
    # sku, start, end, rate
    ("s1", at(0), at(10), 1.0),
    ("s1", at(10), None, 2.0),
    ("s1", at(20), at(30), 9.0),   # correction overlapping the open row
    ("s2", at(0), at(5), 3.0),
    ("s2", at(8), None, 4.0),      # gap between 5 and 8
    ("s3", at(4), at(4), 7.0),     # empty interval covers nothing
]


def brute_price(sku, t):
    cands = [p for p in PRICES if p[0] == sku and p[1] <= t and (p[2] is None or t < p[2])]
    return max(cands, key=lambda p: p[1])[3] if cands else None


def test_effective_segments_pick_latest_start(spark):
    prices = spark.createDataFrame(PRICES, "sku string, s timestamp, e timestamp, rate double")
    segs = effective_segments(prices, ["sku"], "s", "e", prefer=["s"], columns=["rate"])
    probes = [(sku, at(h)) for sku in ("s1", "s2", "s3")
              for h in (-1, 0, 4, 5, 6, 8, 9.5, 10, 15, 20, 25, 30, 40)]
    f = spark.createDataFrame(probes, "sku string, t timestamp")
    out = lookup_join(f, segs, name="p", fact_keys=[F.col("sku")], dim_keys=["sku"],
                      payload=F.col("rate"), at=F.col("t"))
    got = {(r.sku, r.t): r.p for r in out.collect()}
    assert len(got) == len(probes)
    assert got == {(s, t): brute_price(s, t) for s, t in probes}


def test_latest_versions_choose_first_then_filter(spark):
    rows = [("w", "x", at(1), 1, None), ("w", "x", at(2), 2, at(3)),   # newest deleted
            ("w", "y", at(1), 3, None), ("w", "y", at(1), 4, None)]    # tie: seq 4 wins
    h = spark.createDataFrame(rows, "ws string, id string, change_time timestamp, "
                                    "version_seq bigint, delete_time timestamp")
    out = latest_versions(h, ["ws", "id"], ["change_time", "version_seq"], ["delete_time"])
    got = {r.id: (r.version_seq, r.delete_time) for r in out.collect()}
    assert got == {"x": (2, at(3)), "y": (4, None)}

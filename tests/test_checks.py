"""Generic checks on small hand-built rows, against brute force."""

from __future__ import annotations

import datetime as dt

from opsmeter.plans.checks import array_key_profile, grain_check, interval_overlaps

T0 = dt.datetime(2026, 1, 1)


def at(h: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=h)


ROWS = [
    ("k", at(0), at(10)), ("k", at(10), None),   # touching: no overlap
    ("k", at(5), at(6)),                         # inside the first
    ("k", at(20), at(30)),                       # inside the open row
    ("k", at(8), at(8)),                         # empty: overlaps nothing
    ("j", at(0), None), ("j", at(0), None),      # identical open rows overlap each other
    ("i", at(0), at(1)),                         # alone
]


def brute(rows):
    def live(r):
        return r[2] is None or r[2] > r[1]

    out = {}
    for i, a in enumerate(rows):
        if not live(a):
            continue
        n = sum(1 for j, b in enumerate(rows) if j != i and b[0] == a[0] and live(b)
                and (b[2] is None or a[1] < b[2]) and (a[2] is None or b[1] < a[2]))
        if n:
            out[(a[0], a[1], a[2])] = out.get((a[0], a[1], a[2]), []) + [n]
    return out


def test_interval_overlaps_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, "key string, s timestamp, e timestamp")
    got = {}
    for r in interval_overlaps(df, ["key"], "s", "e").collect():
        got.setdefault((r.key, r.s, r.e), []).append(r.overlapping_rows)
    assert {k: sorted(v) for k, v in got.items()} == \
        {k: sorted(v) for k, v in brute(ROWS).items()}


def test_grain_check_sets_null_keys_apart(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 4)],
                               "k string, v int")
    r = grain_check(df, ("k",)).collect()[0]
    assert (r.rows, r.null_key_rows, r.distinct_keys, r.max_rows_per_key) == (5, 2, 2, 2)
    assert abs(r.unique_share - 0.4) < 1e-12


def test_array_key_profile_counts_shapes(spark):
    df = spark.createDataFrame([(["x", "y"],), ([],), (None,), (["x"],)], "ids array<string>")
    r = array_key_profile(df, "ids").collect()[0]
    assert (r.rows, r.null_rows, r.empty_rows, r.keyed_rows, r.max_length,
            r.distinct_ids) == (4, 1, 1, 2, 2, 2)
    assert r.empty_share == 0.5

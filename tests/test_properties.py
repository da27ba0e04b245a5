"""Property tests: the as-of lookup agrees with the rule on random histories."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsmeter.operators.joins import lookup_join
from opsmeter.operators.temporal import validity_windows

T0 = dt.datetime(2026, 1, 1)

versions = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6),
                              st.booleans()), min_size=1, max_size=12)
facts = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                           st.one_of(st.none(), st.integers(-1, 8))), min_size=1, max_size=15)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions, facts, st.booleans())
def test_lookup_picks_greatest_version_at_or_before(spark, vs, fs, broadcast):
    rows = []
    for seq, (eid, hour, copy) in enumerate(vs):
        row = (eid, T0 + dt.timedelta(hours=hour), seq, f"{eid}{seq}")
        rows.append(row)
        if copy:
            rows.append(row)  # an exact repeat
    hist = spark.createDataFrame(rows, "id string, change_time timestamp, "
                                       "version_seq bigint, name string")
    fact_rows = [(e, None if h is None else T0 + dt.timedelta(hours=h)) for e, h in fs]
    fact = spark.createDataFrame(fact_rows, "id string, t timestamp")
    out = lookup_join(fact, validity_windows(hist, ["id"]), name="v",
                      fact_keys=[F.col("id")], dim_keys=["id"], payload=F.col("name"),
                      at=F.col("t"), broadcast=broadcast)

    def rule(e, t):
        if e is None or t is None:
            return None
        cands = [r for r in rows if r[0] == e and r[1] <= t]
        return max(cands, key=lambda r: (r[1], r[2]))[3] if cands else None

    assert Counter((r.id, r.t, r.v) for r in out.collect()) == \
        Counter((e, t, rule(e, t)) for e, t in fact_rows)

"""Every report with reference SQL returns what the SQL returns, at sf0.01."""

from __future__ import annotations

import pytest

from opsmeter import jobs
from opsmeter.plans.reference import reference_names, reference_sql
from tests.compare import assert_same

ORDERED = {"list_cost_by_product"}
# Replays every ingestion day as its own batch; tested on its own at sf0.001.
BATCH_REPLAY = {"daily_cost_upsert"}


@pytest.mark.parametrize("name", [n for n in reference_names() if n not in BATCH_REPLAY])
def test_report_matches_reference(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), reference_sql(name), sf001, ordered=name in ORDERED)


@pytest.mark.parametrize("name", [n for n in reference_names() if n not in BATCH_REPLAY])
def test_report_matches_reference_on_odd_rows(spark, odd, name):
    """The odd tables carry NULL keys, repeated rows and repeated keys."""
    job = getattr(jobs, name)
    assert_same(job(spark, odd), reference_sql(name), odd, ordered=name in ORDERED)

"""Plan shape: lookups are broadcast, scans are pruned, no Python runs in a plan."""

from __future__ import annotations

import contextlib
import io

from stratus.jobs import air
from tests.conftest import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_air_means_push_nothing_through_python(spark):
    text = plan(air.daily_air_means(spark, tables("0.001")))
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters" in text


def test_stored_keys_are_never_broadcast(spark):
    from stratus.operators.merge import new_rows

    batch, stored = spark.range(10).toDF("k"), spark.range(3).toDF("k")
    added = new_rows(batch, stored, ["k"])
    assert "Broadcast" not in plan(added)
    assert sorted(r.k for r in added.collect()) == list(range(3, 10))

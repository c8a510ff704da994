"""Physical plans: few shuffles, no Python in the text path, pruned scans."""

from __future__ import annotations

import re

from canicule.plans import heatwave_jobs as J
from canicule.plans import text_jobs as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_heatwaves_shuffle_at_most_twice(spark, sf001):
    plan = _plan(J.heatwaves(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 2
    assert "partial_max" in plan


def test_heatwave_scan_reads_three_columns(spark, sf001):
    plan = _plan(J.heatwaves(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["DTG", "LOCATION", "TX_DRYB_10"]


def test_station_filter_reaches_the_scan(spark, sf001):
    plan = _plan(J.station_heatwaves(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(LOCATION,W0000260\)", plan)


def test_text_parse_runs_no_python(spark, sf001):
    plan = _plan(T.typed_observations(spark, sf001))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)

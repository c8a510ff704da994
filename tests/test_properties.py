"""Properties: render-then-parse round trip, and the shape of warm runs."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from canicule.plans import heatwave_jobs as J
from canicule.schema import OBSERVATION_COLUMNS, OBSERVATION_FIELDS, OBSERVATION_SCHEMA
from canicule.sources import fixed_width as FW


def _render(value, dtype) -> str:
    if value is None:
        return ""
    if dtype.simpleString() == "timestamp_ntz":
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value:.1f}"
    return value


def _random_rows(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        row = []
        for name, dtype in OBSERVATION_FIELDS:
            kind = dtype.simpleString()
            if kind == "timestamp_ntz":
                v = None if rng.random() < 0.1 else dt.datetime(2019, 1, 1) + dt.timedelta(
                    seconds=rng.randrange(6 * 365 * 86400)
                )
            elif kind == "string":
                v = rng.choice(["", "W0000001", "Één Station", "x", "0", "1"])
            else:
                r = rng.random()
                v = None if r < 0.15 else float("nan") if r < 0.2 else round(rng.uniform(-40, 99), 1)
            row.append(v)
        rows.append(tuple(row))
    return rows


def test_render_then_parse_returns_the_rows(spark):
    rows = _random_rows(3, 200)
    width = 24
    header = "# DTG".ljust(width) + "".join(n.ljust(width) for n in OBSERVATION_COLUMNS[1:])
    lines = ["# made-up delivery for the round trip", header] + [
        "".join(_render(v, t).ljust(width) for v, (_, t) in zip(r, OBSERVATION_FIELDS)) for r in rows
    ]
    table = spark.createDataFrame(
        [("f.txt", i + 1, line) for i, line in enumerate(lines)],
        "path string, line_number bigint, line string",
    )
    back = FW.accepted(FW.parse_lines(table)).orderBy("line_number").collect()

    def canon(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert [canon(tuple(r[c] for c in OBSERVATION_COLUMNS)) for r in back] == [canon(r) for r in rows]
    assert spark.createDataFrame(rows, OBSERVATION_SCHEMA).count() == len(back)


def test_runs_have_consistent_lengths_and_never_touch(spark, sf001):
    runs = J.run_summaries(spark, sf001).where(F.col("from_date").isNotNull()).collect()
    by_station = {}
    for r in runs:
        assert r.duration_in_days == (r.to_date - r.from_date).days + 1
        assert 0 <= r.number_of_tropical_days <= r.duration_in_days
        by_station.setdefault(r.location, []).append((r.from_date, r.to_date))
    for spans in by_station.values():
        spans.sort()
        for (_, end), (start, _) in zip(spans, spans[1:]):
            assert (start - end).days >= 2


def test_heatwaves_are_the_qualifying_runs(spark, sf001):
    hw = {(r.location, r.from_date) for r in J.heatwaves(spark, sf001).collect()}
    runs = J.run_summaries(spark, sf001).collect()
    assert hw == {
        (r.location, r.from_date)
        for r in runs
        if r.duration_in_days >= 5 and r.number_of_tropical_days >= 3
    }


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from canicule.plans import analytics_jobs as A

    jobs = [J.heatwaves, J.daily_max, A.hourly_max, A.reading_spikes]
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([sorted(map(str, job(spark, sf001).collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1]

"""Regional heat events and neighbour medians against brute force on made-up stations."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from canicule.operators import stations as S
from canicule.plans import analytics_jobs as A
from canicule.schema import REPORT_SCHEMA
from tests.helpers import rows_of
from tests.test_stations import haversine

DAY = dt.date(2020, 1, 1)


def events_by_union(coords: dict, heatwaves: list[tuple]) -> list[tuple]:
    """Regional events by merging sets of heatwaves, pair by pair."""
    event = {i: {i} for i in range(len(heatwaves))}
    for i, a in enumerate(heatwaves):
        for j, b in enumerate(heatwaves[:i]):
            near = a[0] in coords and b[0] in coords and haversine(coords[a[0]], coords[b[0]]) <= 50
            if a[0] != b[0] and near and a[1] <= b[2] and b[1] <= a[2]:
                joined = event[i] | event[j]
                event.update(dict.fromkeys(joined, joined))
    out = []
    for members in {frozenset(e) for e in event.values()}:
        rows = [heatwaves[i] for i in members]
        first = min(rows, key=lambda r: (r[1], r[0] or ""))
        out.append((
            first[0], first[1], max(r[2] for r in rows), len(rows), len({r[0] for r in rows}),
            sum(r[3] for r in rows), max(r[5] for r in rows),
        ))
    return out


def test_events_equal_a_union_of_random_heatwaves(spark):
    rng = random.Random(3)
    coords = {f"s{i:02}": (52 + rng.random() * 2, 5 + rng.random() * 2) for i in range(30)}
    # A chain: each station is near the next alone, and overlaps it by one day.
    chain = {f"c{i:02}": (10.0 + 0.4 * i, 20.0) for i in range(40)}
    heatwaves = []
    for name in coords:
        start = rng.randint(0, 20)
        for _ in range(5):
            days = rng.choice([5, 6, 9, 70])
            heatwaves.append((name, start, start + days - 1, days))
            start += days + rng.randint(2, 90)
    heatwaves += [(name, 9 * i, 9 * i + 9, 10) for i, name in enumerate(chain)]
    heatwaves += [(None, 3, 9, 7), ("unplaced", 3, 9, 7)]
    rows = [
        (name, DAY + dt.timedelta(a), DAY + dt.timedelta(b), n, 3, rng.choice([31.0, 35.5, 40.0]))
        for name, a, b, n in heatwaves
    ]
    coords |= chain
    stations = spark.createDataFrame(
        [(k, *v) for k, v in coords.items()], "location string, latitude double, longitude double"
    )
    found = spark.createDataFrame(rows, REPORT_SCHEMA)
    links = S.concurrent_heatwave_pairs(S.pairs_within(stations, 50.0), found)
    assert links.count() == links.distinct().count()
    got = S.regional_heat_events(links, found)
    expected = spark.createDataFrame(events_by_union(coords, rows), got.schema)
    assert rows_of(got) == rows_of(expected)
    assert max(r.heatwaves for r in got.collect()) >= 40


def test_events_cover_the_stored_report(spark, sf001):
    report = A._heatwaves(spark, sf001).selectExpr("count(*)", "sum(duration_in_days)").first()
    events = A.regional_heat_events(spark, sf001).selectExpr("sum(heatwaves)", "sum(station_days)").first()
    assert tuple(events) == tuple(report)


def test_medians_of_random_neighbours(spark):
    rng = random.Random(4)
    # Several stations share each place; whole degrees of temperature make ties common.
    places = [(52 + rng.random(), 5 + rng.random()) for _ in range(9)]
    coords = {f"s{i:02}": rng.choice(places) for i in range(30)}
    days = {(s, d): float(rng.randint(15, 22)) for s in coords for d in range(6) if rng.random() < 0.7}
    expected = []
    for (s, d), own in days.items():
        others = [t for (o, e), t in days.items() if o != s and e == d and haversine(coords[s], coords[o]) <= 50]
        if len(others) >= 3:
            middle = median(others)
            expected.append((s, DAY + dt.timedelta(d), own, len(others), middle, round(own - middle, 3)))
    stations = spark.createDataFrame(
        [(k, *v) for k, v in coords.items()], "location string, latitude double, longitude double"
    )
    series = spark.createDataFrame(
        [(s, DAY + dt.timedelta(d), t) for (s, d), t in days.items()] + [("unplaced", DAY, 20.0)],
        "location string, date date, max_temperature double",
    )
    got = S.neighbour_departures(stations, series, 50.0)
    assert {n % 2 for *_, n, _, _ in expected} == {0, 1}
    assert rows_of(got) == rows_of(spark.createDataFrame(expected, got.schema))
    assert S.neighbour_departures(stations, series.limit(0), 50.0).count() == 0

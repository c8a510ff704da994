"""Station and spatial queries against brute-force computations on the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from canicule.operators import stations as S
from canicule.plans import analytics_jobs as A


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def registry(spark, sf001):
    return {r.location: r for r in A.station_registry(spark, sf001).collect()}


@pytest.fixture(scope="module")
def coords(registry):
    return {k: (r.latitude, r.longitude) for k, r in registry.items() if r.latitude is not None and r.longitude is not None}


@pytest.fixture(scope="module")
def valid_days(spark, sf001):
    days = defaultdict(dict)
    for r in A._daily(spark, sf001).collect():
        v = r.max_temperature
        if r.location is not None and r.date is not None and v is not None and not math.isnan(v):
            days[r.location][r.date] = v
    return days


def near_pairs(coords, km=50.0):
    keys = sorted(coords)
    return {
        (a, b): haversine(coords[a], coords[b])
        for i, a in enumerate(keys)
        for b in keys[i + 1:]
        if haversine(coords[a], coords[b]) <= km
    }


def test_pair_correlation(spark, sf001, coords, valid_days):
    want = {}
    for (a, b), dist in near_pairs(coords).items():
        common = sorted(set(valid_days[a]) & set(valid_days[b]))
        if len(common) < 20:
            continue
        x = np.array([valid_days[a][d] for d in common])
        y = np.array([valid_days[b][d] for d in common])
        corr = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
        want[(a, b)] = (round(dist, 6), len(common), None if corr is None else round(corr, 6))
    got = {
        (r.location_a, r.location_b): (
            round(r.distance_km, 6),
            r.common_days,
            None if r.correlation is None else round(r.correlation, 6),
        )
        for r in A.station_pair_correlation(spark, sf001).collect()
    }
    assert got == want


def test_concurrent_heatwave_pairs(spark, sf001, coords):
    hw = defaultdict(list)
    for r in A._heatwaves(spark, sf001).collect():
        if r.from_date is not None:
            hw[r.location].append((r.from_date, r.to_date))
    want = set()
    for (a, b), dist in near_pairs(coords).items():
        for fa, ta in hw[a]:
            for fb, tb in hw[b]:
                start, end = max(fa, fb), min(ta, tb)
                if start <= end:
                    want.add((a, fa, b, fb, (end - start).days + 1, round(dist, 6)))
    got = {
        (r.location_a, r.from_date_a, r.location_b, r.from_date_b, r.overlap_days, round(r.distance_km, 6))
        for r in A.concurrent_heatwave_pairs(spark, sf001).collect()
    }
    assert got == want


def test_grid_heatwave_days(spark, sf001, coords):
    cells = {k: (math.floor(la / 0.5) * 0.5, math.floor(lo / 0.5) * 0.5) for k, (la, lo) in coords.items()}
    covered = defaultdict(set)
    for r in A._heatwaves(spark, sf001).collect():
        if r.from_date is not None and r.location in cells:
            for k in range((r.to_date - r.from_date).days + 1):
                covered[r.location].add(r.from_date.toordinal() + k)
    want = {}
    for cell in set(cells.values()):
        members = [k for k, c in cells.items() if c == cell]
        dates = set().union(*[covered[m] for m in members])
        want[cell] = (len(members), sum(len(covered[m]) for m in members), len(dates))
    got = {(r.cell_lat, r.cell_lon): (r.stations, r.station_days, r.dates) for r in A.grid_heatwave_days(spark, sf001).collect()}
    assert got == want


def test_station_name_variants(spark, sf001, registry):
    table = pq.read_table(f"{sf001}/observations.parquet", columns=["LOCATION", "NAME"]).to_pylist()
    counts = Counter((r["LOCATION"], r["NAME"]) for r in table if r["LOCATION"] is not None and r["NAME"] is not None)
    per_station = Counter(loc for loc, _ in counts)
    def fold(s):
        return unicodedata.normalize("NFC", s).casefold()

    want = set()
    for (loc, name), n in counts.items():
        if per_station[loc] > 1:
            main = registry.get(loc)
            same = main is not None and main.name is not None and fold(name) == fold(main.name)
            want.add((loc, name, n, fold(name), same))
    got = {(r.location, r.name, r.rows, r.folded, r.same_as_main) for r in A.station_name_variants(spark, sf001).collect()}
    assert got == want


def test_approx_quantiles_within_rank_error(spark, sf001, valid_days):
    for r in A.approx_daily_max_quantiles(spark, sf001).collect():
        values = np.array(sorted(valid_days[r.location].values()))
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert v in values
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def test_approx_distinct_stations_within_five_percent(spark, sf001):
    table = pq.read_table(f"{sf001}/observations.parquet", columns=["DTG", "LOCATION"]).to_pylist()
    exact = defaultdict(set)
    rows = Counter()
    for r in table:
        if r["DTG"] is not None and r["LOCATION"] is not None:
            key = (r["DTG"].year, r["DTG"].month)
            exact[key].add(r["LOCATION"])
            rows[key] += 1
    got = {(r.year, r.month): (r.readings, r.stations) for r in A.approx_distinct_stations_per_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, (readings, stations) in got.items():
        assert readings == rows[key]
        assert abs(stations - len(exact[key])) <= 0.05 * len(exact[key])


def test_nearest_station_on_hard_layouts(spark):
    import random

    from canicule.operators.stations import nearest_station

    rng = random.Random(11)
    points = [(f"S{i:03d}", 52.0 + rng.uniform(0, 0.001), 5.0 + rng.uniform(0, 0.001)) for i in range(300)]
    points += [("T001", 40.0, 10.0), ("T000", 40.0, 10.0), ("T002", 40.0, 10.0)]
    points += [("U001", 0.0, 179.999), ("U002", 0.0, -179.999)]
    points += [("V001", -33.0, 151.0), ("V002", -33.0, 151.1), ("V000", -33.0, 150.9)]
    points += [("FAR", -80.0, -60.0)]
    stations = spark.createDataFrame(points, "location string, latitude double, longitude double")
    got = {r.location: (r.nearest, round(r.distance_km, 6)) for r in nearest_station(stations, max_per_cell=16).collect()}
    want = {}
    for a, la, lo in points:
        best = min((haversine((la, lo), (lb, lob)), b) for b, lb, lob in points if b != a)
        want[a] = (best[1], round(best[0], 6))
    assert got == want


def test_pairs_within_equal_brute_force_with_a_station_at_the_pole(spark):
    rng = random.Random(4)
    points = [("pole", 89.95, 10.0), ("south", -90.0, 0.0), ("east", 10.0, 179.99), ("west", 10.0, -179.99)]
    points += [(f"n{k}", rng.uniform(87, 90), rng.uniform(-180, 180)) for k in range(40)]
    points += [(f"m{k}", rng.uniform(-3, 60), rng.choice([-1, 1]) * rng.uniform(176, 180)) for k in range(200)]

    stations = spark.createDataFrame(points, "location string, latitude double, longitude double")
    got = {r.location: (r.nearest, round(r.distance_km, 6)) for r in nearest_station(stations, max_per_cell=16).collect()}
    want = {}
    for a, la, lo in points:
        best = min((haversine((la, lo), (lb, lob)), b) for b, lb, lob in points if b != a)
        want[a] = (best[1], round(best[0], 6))
    assert got == want


def test_pairs_within_equal_brute_force_with_a_station_at_the_pole(spark):
    rng = random.Random(4)
    points = [("pole", 89.95, 10.0), ("south", -90.0, 0.0), ("east", 10.0, 179.99), ("west", 10.0, -179.99)]
    points += [(f"n{k}", rng.uniform(87, 90), rng.uniform(-180, 180)) for k in range(40)]
    points += [(f"m{k}", rng.uniform(-3, 60), rng.choice([-1, 1]) * rng.uniform(176, 180)) for k in range(200)]

    def distance(a, b):
        (p, x), (q, y) = ((math.radians(v) for v in c[1:]) for c in (a, b))
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
        return 2 * S.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))

    stations = spark.createDataFrame(points, "location string, latitude double, longitude double")
    for radius in (60.0, 700.0):
        expected = {(a[0], b[0]) for a in points for b in points if a[0] < b[0] and haversine(a[1:], b[1:]) <= radius}
        assert {(r.location_a, r.location_b) for r in S.pairs_within(stations, radius).collect()} == expected
    southern = S._cells(stations, 60.0).where("latitude < 60")
    assert southern.select("_j").distinct().count() > 5  # one polar station leaves the other cells small


def test_series_meet_in_blocks(spark, capsys, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_STATIONS", 4)
    rng, start = random.Random(8), dt.date(2003, 7, 1)
    coords = {f"s{i:02}": (52 + rng.random(), 5 + rng.random()) for i in range(14)}
    coords["twin"] = coords["s00"]
    days = {(s, d): rng.gauss(20, 5) for s in coords for d in range(40) if rng.random() < 0.8}
    days |= {("s01", d): 1e6 + 0.1 for d in range(40)} | {("s02", d): 1e6 + d % 3 / 1000 for d in range(40)}
    stations = spark.createDataFrame([(k, *v) for k, v in coords.items()], "location string, latitude double, longitude double")
    series = spark.createDataFrame(
        [(s, start + dt.timedelta(d), t) for (s, d), t in days.items()], "location string, date date, max_temperature double"
    )
    near = {(r.location_a, r.location_b) for r in S.pairs_within(stations, 50.0).collect()}
    expected = {}
    for a, b in near:
        x, y = np.array([(days[a, d], days[b, d]) for d in range(40) if (a, d) in days and (b, d) in days]).T
        expected[a, b] = len(x), None if "s01" in (a, b) else pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    pairs = S.pair_correlation(stations, series, 50.0)
    assert {(r.location_a, r.location_b): (r.common_days, r.correlation) for r in pairs.collect()} == {
        pair: found for pair, found in expected.items() if found[0] >= 20
    }
    # Both comparisons send whole series, not a row for each day of each pair of neighbours.
    for found in (pairs, S.neighbour_departures(stations, series, 50.0)):
        found.explain()
        plan = capsys.readouterr().out
        assert "GroupsInArrow" in plan and plan.index("GroupsInArrow") < plan.index("collect_list")

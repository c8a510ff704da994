"""Heatwave rules on hand-worked daily series, all stations in one table."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from canicule.operators.daily import chronological, classify_days, daily_max, warm_days
from canicule.operators.heatwaves import detect_heatwaves
from canicule.operators.runs import day_gaps, label_runs
from canicule.schema import HeatwaveCriteria
from tests.helpers import daily_series, observations

NAN = float("nan")

# Station, first day, daily maxima ('-' no row, None a null value), expected heatwaves.
SERIES = [
    ("minimal", "2003-07-01", [26, 31, 32, 33, 26], [("2003-07-01", "2003-07-05", 5, 3, 33.0)]),
    ("too_short", "2003-07-01", [31, 32, 33, 34], []),
    ("too_mild", "2003-07-01", [26, 31, 32, 26, 26, 26], []),
    ("equal_25", "2003-07-01", [31, 32, 25, 33, 26, 26], []),
    ("equal_30", "2003-07-01", [26, 31, 30, 32, 26], []),
    ("just_above", "2003-07-01", [25.1, 30.1, 30.1, 30.1, 25.1], [("2003-07-01", "2003-07-05", 5, 3, 30.1)]),
    ("scattered", "2003-07-01", [20, 31, 26, 32, 26, 33, 20], [("2003-07-02", "2003-07-06", 5, 3, 33.0)]),
    ("missing_day", "2003-07-01", [31, 32, 33, "-", 31, 32, 33], []),
    ("null_day", "2003-07-01", [31, 32, 33, None, 31, 32, 33], []),
    (
        "two_waves",
        "2003-07-01",
        [31, 32, 33, 26, 26, 20, 26, 34, 35, 36, 26, 27],
        [("2003-07-01", "2003-07-05", 5, 3, 33.0), ("2003-07-07", "2003-07-12", 6, 3, 36.0)],
    ),
    ("year_end", "2003-12-30", [26, 31, 32, 33, 26], [("2003-12-30", "2004-01-03", 5, 3, 33.0)]),
    ("leap_day", "2004-02-27", [26, 31, 32, 33, 26], [("2004-02-27", "2004-03-02", 5, 3, 33.0)]),
    ("nan_day", "2003-07-01", [26, 31, NAN, 33, 26], [("2003-07-01", "2003-07-05", 5, 3, NAN)]),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = []
    for station, first, values, _ in SERIES:
        rows += daily_series(station, first, [float(v) if isinstance(v, int) else v for v in values])
    return observations(spark, rows)


def _as_tuple(r):
    return (
        r.from_date.isoformat(),
        r.to_date.isoformat(),
        r.duration_in_days,
        r.number_of_tropical_days,
        r.max_temperature,
    )


def _same(a, b):
    return all(
        (isinstance(x, float) and math.isnan(x) and isinstance(y, float) and math.isnan(y)) or x == y
        for x, y in zip(a, b)
    )


@pytest.mark.parametrize("station,first,values,expected", SERIES, ids=[s[0] for s in SERIES])
def test_station_report(readings, station, first, values, expected):
    got = sorted(_as_tuple(r) for r in detect_heatwaves(readings, location=station).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert _same(g, e)


def test_all_station_report_is_union_of_station_reports(readings):
    everything = detect_heatwaves(readings).collect()
    expected = sum(len(s[3]) for s in SERIES)
    assert len(everything) == expected
    assert {r.location for r in everything} == {s[0] for s in SERIES if s[3]}


def test_station_report_has_five_columns(readings):
    df = detect_heatwaves(readings, location="minimal")
    assert df.columns == [
        "from_date",
        "to_date",
        "duration_in_days",
        "number_of_tropical_days",
        "max_temperature",
    ]


def test_unknown_station_gives_no_rows(readings):
    assert detect_heatwaves(readings, location="MINIMAL").count() == 0


def test_null_time_warm_reading_is_a_run_of_its_own(spark):
    rows = daily_series("solo", "2003-07-01", [31.0, 32.0]) + [(None, "solo", 35.0)]
    crit = HeatwaveCriteria(25.0, 30.0, 1, 0)
    got = detect_heatwaves(observations(spark, rows), crit).collect()
    nulls = [r for r in got if r.from_date is None]
    assert len(nulls) == 1 and nulls[0].duration_in_days == 1 and nulls[0].to_date is None
    assert len(got) == 2


def test_daily_max_uses_written_day_and_ignores_repeats(spark):
    rows = [
        (dt.datetime(2003, 7, 1, 0, 0), "a", 20.0),
        (dt.datetime(2003, 7, 1, 23, 59, 59), "a", 30.0),
        (dt.datetime(2003, 7, 1, 23, 59, 59), "a", 30.0),
        (dt.datetime(2003, 7, 2, 0, 0), "a", None),
    ]
    got = {(r.date.isoformat(), r.max_temperature) for r in daily_max(observations(spark, rows)).collect()}
    assert got == {("2003-07-01", 30.0), ("2003-07-02", None)}


def test_flags_are_strict(spark):
    rows = [(dt.datetime(2003, 7, d, 12), "a", v) for d, v in [(1, 25.0), (2, 30.0), (3, 30.1), (4, None)]]
    rows.append((dt.datetime(2003, 7, 5, 12), "a", NAN))
    flags = {
        r.date.day: (r.above_threshold, r.tropical_day)
        for r in classify_days(daily_max(observations(spark, rows))).collect()
    }
    assert flags == {1: (0, 0), 2: (1, 0), 3: (1, 1), 4: (0, 0), 5: (1, 1)}


def test_run_labels_restart_per_station(spark):
    rows = daily_series("a", "2003-07-01", [30.0, 30.0, 20.0, 30.0]) + daily_series(
        "b", "2003-07-02", [30.0, 30.0]
    )
    labels = label_runs(day_gaps(warm_days(daily_max(observations(spark, rows)))))
    got = {(r.location, r.date.day): (r.flag_run, r.group_id) for r in labels.collect()}
    assert got == {
        ("a", 1): (1, 1),
        ("a", 2): (0, 1),
        ("a", 4): (1, 2),
        ("b", 2): (1, 1),
        ("b", 3): (0, 1),
    }


def test_chronological_order_puts_null_date_first(spark):
    rows = daily_series("b", "2003-07-02", [30.0]) + daily_series("a", "2003-07-02", [30.0])
    rows.append((None, "a", 1.0))
    ordered = chronological(daily_max(observations(spark, rows))).collect()
    assert [(r.date is None, r.location) for r in ordered][:3] == [(True, "a"), (False, "a"), (False, "b")]


def test_order_and_partitioning_change_nothing(readings):
    a = detect_heatwaves(readings).orderBy("location", "from_date").collect()
    shuffled = readings.repartition(7).orderBy(F.rand(3))
    b = detect_heatwaves(shuffled).orderBy("location", "from_date").collect()
    assert [str(r) for r in a] == [str(r) for r in b]


def test_reconcile_reports(spark):
    from canicule.operators.heatwaves import reconcile_reports

    left_rows = daily_series("a", "2003-07-01", [26.0, 31.0, 32.0, 33.0, 26.0]) + daily_series(
        "b", "2003-07-01", [26.0, 31.0, 32.0, 33.0, 26.0]
    )
    right_rows = daily_series("a", "2003-07-01", [26.0, 31.0, 32.0, 33.0, 26.0, 27.0]) + daily_series(
        "c", "2003-07-01", [26.0, 31.0, 32.0, 33.0, 26.0]
    )
    left = detect_heatwaves(observations(spark, left_rows))
    right = detect_heatwaves(observations(spark, right_rows))
    got = {(r.location, r.status) for r in reconcile_reports(left, right).collect()}
    assert got == {("a", "changed"), ("b", "only_left"), ("c", "only_right")}
    assert reconcile_reports(left, left).count() == 0


def test_null_dated_warm_day_is_a_predecessor(spark):
    rows = daily_series("a", "2003-07-01", [30.0, 30.0]) + [(None, "a", 31.0)]
    labels = label_runs(day_gaps(warm_days(daily_max(observations(spark, rows)))))
    got = [
        (None if r.date is None else r.date.day, r.prev_date, r.date_diff, r.flag_run, r.group_id)
        for r in labels.orderBy(F.col("date").asc_nulls_first()).collect()
    ]
    assert got == [(None, None, None, 1, 1), (1, None, None, 1, 2), (2, dt.date(2003, 7, 1), 1, 0, 2)]

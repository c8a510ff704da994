"""Data-quality checks on small hand-built readings."""

from __future__ import annotations

import datetime as dt

from canicule.operators.quality import (
    conflicting_readings,
    dedup_observations,
    duplicate_reading_keys,
    implausible_readings,
    reading_spikes,
)
from tests.helpers import observations


def _ts(day, h, m=0, s=0):
    return dt.datetime(2021, 7, day, h, m, s)


def test_spikes_across_midnight_and_at_exactly_one_hour(spark):
    # Made-up readings for the test.
    rows = [
        (_ts(1, 23, 30), "a", 20.0), (_ts(2, 0, 10), "a", 30.0),
        (_ts(1, 22, 30), "b", 20.0), (_ts(2, 0, 10), "b", 30.0),
        (_ts(1, 23, 0), "c", 20.0), (_ts(2, 0, 0), "c", 28.5),
        (_ts(3, 12, 0), "d", 20.0), (_ts(3, 12, 30), "d", 27.9), (_ts(3, 12, 45), "d", 17.0),
        (_ts(3, 12, 45), "d", 16.0), (_ts(3, 13, 0), "d", None),
    ]
    got = {(r.location, r.dtg, r.prev_dtg, r.jump) for r in reading_spikes(observations(spark, rows)).collect()}
    assert got == {
        ("a", _ts(2, 0, 10), _ts(1, 23, 30), 10.0),
        ("c", _ts(2, 0, 0), _ts(1, 23, 0), 8.5),
        ("d", _ts(3, 12, 45), _ts(3, 12, 30), 17.0 - 27.9),
    }


def test_repeated_and_conflicting_keys(spark):
    rows = [(_ts(1, 1), "a", 20.0), (_ts(1, 1), "a", 20.0), (_ts(1, 2), "a", 20.0),
            (_ts(1, 2), "a", 22.5), (_ts(1, 2), "a", float("nan")), (_ts(1, 3), None, 1.0),
            (_ts(1, 3), None, 2.0)]
    obs = observations(spark, rows)
    keys = {(r.dtg.hour, r.rows, r.distinct_tx, r.identical) for r in duplicate_reading_keys(obs).collect()}
    assert keys == {(1, 2, 1, True), (2, 3, 3, False)}
    conflicts = [(r.min_tx, r.max_tx, r.spread, r.rows) for r in conflicting_readings(obs).collect()]
    assert conflicts == [(20.0, 22.5, 2.5, 3)]


def test_repeated_keys_are_found_in_one_shuffle(spark, capsys):
    # Made-up readings: NaN, null and both zeros repeat.
    nan = float("nan")
    hours = {1: [nan, nan], 2: [None, None], 3: [0.0, -0.0], 4: [nan, None, 1.0, nan, 1.0], 5: [nan]}
    rows = [(_ts(1, hour), "a", value) for hour, values in hours.items() for value in values]
    rows += [(None, "a", 1.0)] * 2 + [(_ts(1, 1), None, 1.0)] * 2
    found = duplicate_reading_keys(observations(spark, rows).repartition(3))
    assert {(r.dtg.hour, r.rows, r.distinct_tx, r.identical) for r in found.collect()} == {
        (1, 2, 1, True), (2, 2, 0, True), (3, 2, 1, True), (4, 5, 2, False)
    }
    capsys.readouterr()
    duplicate_reading_keys(observations(spark, rows)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_implausible_checks(spark):
    rows = [(_ts(1, 1), "a", float("nan")), (_ts(1, 2), "a", 61.0), (_ts(1, 3), "a", None)]
    got = {(r.check, r.DTG.hour) for r in implausible_readings(observations(spark, rows)).collect()}
    assert got == {("temperature_range", 1), ("temperature_range", 2)}


def test_repeats_are_dropped_after_rows_are_dealt_out(spark, capsys):
    rows = [(_ts(1, 1), "a", 0.0), (_ts(1, 1), "a", -0.0), (_ts(1, 1), "a", None), (_ts(1, 1), "a", None), (_ts(1, 1), "b", 0.0)]
    found = dedup_observations(observations(spark, rows))
    assert found.count() == 3
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out.split("Exchange")[1]  # no table of rows per file

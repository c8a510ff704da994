"""Report sinks: JSON Lines shape, lossless round trip, partition-wise replacement."""

from __future__ import annotations

import datetime as dt
import json
import math

from canicule.operators.heatwaves import detect_heatwaves
from canicule.schema import HeatwaveCriteria
from canicule.sources.reports import (
    read_json_report,
    to_json_lines,
    write_json_report,
    write_partitioned_by_year,
)
from tests.helpers import daily_series, observations

NAN = float("nan")


def _report(spark):
    rows = (
        daily_series("a", "2003-07-01", [26.0, 31.0, 32.0, 33.0, 26.0])
        + daily_series("b", "2003-07-01", [26.0, 31.0, NAN, 33.0, 26.0])
        + daily_series("c", "2004-07-01", [26.0, 31.0, 32.0, 33.0, 26.0])
        + [(None, "d", 40.0)]
    )
    return detect_heatwaves(observations(spark, rows), HeatwaveCriteria(25.0, 30.0, 1, 0))


def test_one_station_json_matches_the_documented_object(spark):
    rows = daily_series("minimal", "2003-07-01", [26.0, 31.0, 32.0, 33.0, 26.0])
    report = detect_heatwaves(observations(spark, rows), location="minimal")
    assert [r.value for r in to_json_lines(report).collect()] == [
        '{"from_date":"2003-07-01","to_date":"2003-07-05","duration_in_days":5,'
        '"number_of_tropical_days":3,"max_temperature":33.0}'
    ]


def test_json_omits_nulls_and_quotes_numbers_json_lacks(spark, scratch):
    rows = daily_series("e", "2003-07-01", [26.0, float("inf"), 26.0])
    report = _report(spark).union(detect_heatwaves(observations(spark, rows), HeatwaveCriteria(25.0, 30.0, 1, 0)))
    lines = [r.value for r in to_json_lines(report).collect()]
    values = {json.loads(v)["location"]: v for v in lines}
    assert values["b"].endswith('"max_temperature":"NaN"}')
    assert values["e"].endswith('"max_temperature":"Infinity"}')
    write_json_report(report, f"{scratch}/odd")
    back = {r.location: r.max_temperature for r in read_json_report(spark, f"{scratch}/odd").collect()}
    assert math.isnan(back["b"]) and back["e"] == math.inf
    assert "from_date" not in values["d"] and "to_date" not in values["d"]


def test_round_trip_is_lossless_and_replaces(spark, scratch):
    report = _report(spark)
    write_json_report(report, f"{scratch}/r")
    write_json_report(report, f"{scratch}/r")
    back = read_json_report(spark, f"{scratch}/r", report.columns)

    def canon(df):
        return sorted(
            tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
            for r in df.collect()
        ).__repr__()

    assert back.schema == report.schema or back.columns == report.columns
    assert canon(back) == canon(report)


def test_partitioned_write_replaces_only_written_years(spark, scratch):
    report = _report(spark)
    path = f"{scratch}/by_year"
    first = write_partitioned_by_year(report, path)
    assert first.columns[0] == "year" and first.count() == report.count()
    only_2004 = report.where("from_date >= '2004-01-01'")
    changed = only_2004.withColumn("duration_in_days", only_2004["duration_in_days"] + 100)
    after = write_partitioned_by_year(changed, path)
    years = {(r.year, r.duration_in_days > 100) for r in after.collect()}
    assert (2003, False) in years and (2004, True) in years and (2004, False) not in years
    assert after.where("year IS NULL").count() == 1


def test_dates_read_back_as_dates(spark, scratch):
    write_json_report(_report(spark), f"{scratch}/r2")
    back = read_json_report(spark, f"{scratch}/r2")
    assert {r.from_date for r in back.collect()} == {dt.date(2003, 7, 1), dt.date(2004, 7, 1), None}


def test_changes_between_two_runs(spark):
    from canicule.operators.heatwaves import diff_report_runs
    from canicule.schema import REPORT_SCHEMA

    def day(n):
        return dt.date(2020, 7, n)

    # Made-up reports: a null station, a maximum that is no number, one row of each change.
    before = [("a", day(1), day(5), 5, 3, 33.0), (None, day(1), day(6), 6, 3, NAN), ("b", day(1), day(5), 5, 3, 31.0), ("c", day(1), day(5), 5, 3, 31.0)]
    after = [("a", day(1), day(5), 5, 3, 33.0), (None, day(1), day(6), 6, 3, NAN), ("b", day(1), day(7), 7, 4, NAN), ("c", day(2), day(5), 4, 3, 31.0)]
    runs = [spark.createDataFrame(rows, REPORT_SCHEMA) for rows in (before, after)]
    found = diff_report_runs(*runs)
    assert found.columns == [
        "location", "from_date", "change", "to_date_before", "to_date_after", "duration_in_days_before", "duration_in_days_after",
        "number_of_tropical_days_before", "number_of_tropical_days_after", "max_temperature_before", "max_temperature_after",
    ]
    got = sorted((r.location, r.from_date.day, r.change, r.duration_in_days_before, r.duration_in_days_after) for r in found.collect())
    assert got == [("b", 1, "changed", 5, 7), ("c", 1, "removed", 5, None), ("c", 2, "added", None, 4)]
    swapped = {r.change for r in diff_report_runs(*runs[::-1]).where("location = 'c' and day(from_date) = 1").collect()}
    assert swapped == {"added"}

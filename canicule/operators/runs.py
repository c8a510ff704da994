"""Runs of consecutive days: labelling and summarising them per station.

A run is a maximal set of one station's selected days with consecutive calendar
dates.  Two formulations are offered:

* the step-by-step one (previous day, gap, start flag, running sum) that shows
  each intermediate column, and
* a single-window one: within a station, ``date - row_number()`` is constant
  along a run of consecutive dates and changes at every gap, so it serves as a
  run key without a second window.

Both window over one station at a time, after the daily reduction, so each
window partition holds at most one row per calendar day of that station: the
size is bounded by the length of the record, not by the number of readings.
Summaries group by (station, run key); the window's hash partitioning on the
station already satisfies that grouping, so no further shuffle is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule.operators.daily import above


def _station_window(keys: Sequence[str], date_col: str = "date"):
    return Window.partitionBy(*keys).orderBy(F.col(date_col).asc_nulls_first())


def day_gaps(days: DataFrame, *, keys: Sequence[str] = ("location",)) -> DataFrame:
    """Add each day's previous selected day (``prev_date``) and the gap in days.

    Days are ordered by date with the null date first; a null-dated day is a
    predecessor like any other, so the day after it has a null ``prev_date``.
    """
    w = _station_window(keys)
    prev = F.lag("date", 1).over(w)
    return days.withColumn("prev_date", prev).withColumn(
        "date_diff", F.datediff(F.col("date"), F.col("prev_date"))
    )


def label_runs(gaps: DataFrame, *, keys: Sequence[str] = ("location",)) -> DataFrame:
    """Add ``flag_run`` (1 where a run starts) and ``group_id`` (1, 2, 3… per station)."""
    w = _station_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(F.col("date_diff") == 1, F.lit(0)).otherwise(F.lit(1))
    return gaps.withColumn("flag_run", start).withColumn(
        "group_id", F.sum("flag_run").over(w)
    )


def run_key(keys: Sequence[str] = ("location",), date_col: str = "date") -> Column:
    """A per-station run key: ``date - row_number()`` over the station's days.

    Dates must be unique per station (true after a daily reduction).  The key is
    null for a null date, which then forms a run of its own.
    """
    rn = F.row_number().over(_station_window(keys, date_col))
    return F.date_sub(F.col(date_col), rn.cast("int"))


def summarize_runs(
    days: DataFrame,
    *,
    tropical_threshold: float | Column = 30.0,
    keys: Sequence[str] = ("location",),
) -> DataFrame:
    """One row per run: ``keys``, from/to date, duration, tropical days, peak.

    ``days`` holds the selected (e.g. warm) station-days with ``date`` and
    ``max_temperature``.  Tropical days are those strictly above
    ``tropical_threshold`` (``NaN`` counts); the peak ranks ``NaN`` highest.
    """
    value = F.col("max_temperature")
    return (
        days.withColumn("_run", run_key(keys))
        .groupBy(*keys, "_run")
        .agg(
            F.min("date").alias("from_date"),
            F.max("date").alias("to_date"),
            F.count(F.lit(1)).alias("duration_in_days"),
            F.count_if(above(value, tropical_threshold)).alias("number_of_tropical_days"),
            F.max(value).alias("max_temperature"),
        )
        .drop("_run")
    )


def runs_of(
    daily: DataFrame,
    selected: Column,
    *,
    keys: Sequence[str] = ("location",),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Runs of the days for which ``selected`` holds, with custom aggregates.

    Returns ``keys``, ``from_date``, ``to_date``, ``duration_in_days`` and the
    given aggregates, one row per run.
    """
    return (
        daily.where(selected)
        .withColumn("_run", run_key(keys))
        .groupBy(*keys, "_run")
        .agg(
            F.min("date").alias("from_date"),
            F.max("date").alias("to_date"),
            F.count(F.lit(1)).alias("duration_in_days"),
            *aggregates,
        )
        .drop("_run")
    )

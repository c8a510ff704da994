"""Heatwave detection: daily maxima → warm days → runs → qualifying runs.

The plan has two shuffles: the daily aggregate (on station and day, after a
partial aggregate in every scan task) and the per-station window that numbers
the runs.  The run summary groups by station and run key and reuses the
window's partitioning.  Shuffling the readings on the station alone would save
the second shuffle, but every scan task would then send its partial maxima of a
station holding a large share of the readings to one reducer; keyed by
(station, day) that load spreads evenly, and the second shuffle moves only
station-days, a small table.  The station filter, when given, is applied to the raw
readings so that it reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.operators.daily import daily_max, warm_days
from canicule.operators.runs import summarize_runs
from canicule.schema import (
    DEFAULT_CRITERIA,
    REPORT_COLUMNS,
    STATION_COL,
    STATION_REPORT_COLUMNS,
    HeatwaveCriteria,
)

# Every warm run of every station, as SQL over an ``observations`` view; the
# heatwave report adds the duration and tropical-day minimums.  Tests use these
# as independent statements of the same results.
WARM_RUNS_SQL = """
WITH daily AS (
  SELECT LOCATION AS location, CAST(DTG AS DATE) AS d, max(TX_DRYB_10) AS tx
  FROM observations GROUP BY 1, 2
), warm AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY location ORDER BY d) AS INT) AS anchor
  FROM daily WHERE tx > {threshold}
), runs AS (
  SELECT location, min(d) AS from_date, max(d) AS to_date,
         CAST(count(*) AS BIGINT) AS duration_in_days,
         CAST(count(*) FILTER (WHERE tx > {tropical_threshold}) AS BIGINT) AS number_of_tropical_days,
         max(tx) AS max_temperature
  FROM warm GROUP BY location, anchor
)
SELECT * FROM runs
"""

HEATWAVES_SQL = (
    WARM_RUNS_SQL
    + "WHERE duration_in_days >= {min_days} AND number_of_tropical_days >= {min_tropical_days}\n"
)


def heatwaves_sql(criteria: HeatwaveCriteria = DEFAULT_CRITERIA) -> str:
    """The all-station heatwave report as SQL for the given criteria."""
    return HEATWAVES_SQL.format(
        threshold=criteria.threshold,
        tropical_threshold=criteria.tropical_threshold,
        min_days=criteria.min_days,
        min_tropical_days=criteria.min_tropical_days,
    )


def run_summaries_from_daily(
    daily: DataFrame, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Every warm run of every station, before the heatwave criteria."""
    warm = warm_days(daily, threshold=criteria.threshold)
    return summarize_runs(warm, tropical_threshold=criteria.tropical_threshold).select(
        *STATION_REPORT_COLUMNS
    )


def qualify(runs: DataFrame, criteria: HeatwaveCriteria = DEFAULT_CRITERIA) -> DataFrame:
    """Keep runs long enough and with enough tropical days (both ``>=``)."""
    return runs.where(
        (F.col("duration_in_days") >= criteria.min_days)
        & (F.col("number_of_tropical_days") >= criteria.min_tropical_days)
    )


def heatwaves_from_daily(
    daily: DataFrame, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """The all-station heatwave report from a daily-maximum series."""
    return qualify(run_summaries_from_daily(daily, criteria), criteria)


def detect_heatwaves(
    observations: DataFrame,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
    *,
    location: str | None = None,
) -> DataFrame:
    """Heatwaves found in raw readings.

    With ``location=None`` every station is analysed and the report leads with
    a ``location`` column.  With a station code only that station's readings
    count (exact, case-sensitive match) and the report has the five columns
    ``from_date, to_date, duration_in_days, number_of_tropical_days,
    max_temperature``.
    """
    readings = observations.select("DTG", STATION_COL, "TX_DRYB_10")
    if location is not None:
        readings = readings.where(F.col(STATION_COL) == F.lit(location))
    report = heatwaves_from_daily(daily_max(readings), criteria)
    if location is not None:
        return report.select(*REPORT_COLUMNS)
    return report


def reconcile_reports(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two all-station heatwave reports keyed by station and start date.

    One row per heatwave present in either report and not identical in both:
    location, from_date, ``status`` (``only_left``, ``only_right`` or
    ``changed``) and both versions' to_date, duration, tropical days and maximum.  Stations
    and dates match null-safely; a NaN maximum equals a NaN maximum.
    """
    cols = ["to_date", "duration_in_days", "number_of_tropical_days", "max_temperature"]
    lhs = left.select(
        F.col("location").alias("_l_loc"),
        F.col("from_date").alias("_l_from"),
        *[F.col(c).alias(f"left_{c}") for c in cols],
        F.lit(True).alias("_in_left"),
    )
    rhs = right.select(
        F.col("location").alias("_r_loc"),
        F.col("from_date").alias("_r_from"),
        *[F.col(c).alias(f"right_{c}") for c in cols],
        F.lit(True).alias("_in_right"),
    )
    joined = lhs.join(
        rhs,
        F.col("_l_loc").eqNullSafe(F.col("_r_loc")) & F.col("_l_from").eqNullSafe(F.col("_r_from")),
        "full",
    )
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}"))
    status = (
        F.when(F.col("_in_right").isNull(), F.lit("only_left"))
        .when(F.col("_in_left").isNull(), F.lit("only_right"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(
        F.coalesce("_l_loc", "_r_loc").alias("location"),
        F.coalesce("_l_from", "_r_from").alias("from_date"),
        status.alias("status"),
        *[F.col(f"left_{c}") for c in cols],
        *[F.col(f"right_{c}") for c in cols],
    ).where(F.col("status").isNotNull())


def diff_report_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between an earlier and a later run of the report.

    One row per heatwave that was ``added``, ``removed`` or ``changed``, with each run's
    values side by side; a heatwave whose first day moved is one removed and one added.
    """
    kinds = F.create_map(
        *map(F.lit, ("only_left", "removed", "only_right", "added", "changed", "changed"))
    )
    cols = ("to_date", "duration_in_days", "number_of_tropical_days", "max_temperature")
    return reconcile_reports(before, after).select(
        "location",
        "from_date",
        kinds[F.col("status")].alias("change"),
        *(F.col(f"{side}_{c}").alias(f"{c}_{run}") for c in cols for side, run in (("left", "before"), ("right", "after"))),
    )

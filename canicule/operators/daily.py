"""Daily series: from readings to one maximum per station and calendar day.

Every heatwave job starts here.  The reduction is a plain ``groupBy`` on
(station, day): Spark aggregates partially inside each scan task before the
shuffle, so a station that holds a large share of all readings still leaves at
most one row per day per task, and the shuffle carries station-days rather than
readings.  The day is the calendar date written in the timestamp (the
timestamps are wall-clock ``TIMESTAMP_NTZ``), so no session time zone can move a
reading to another day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canicule.schema import STATION_COL, TIME_COL, VALUE_COL


def station_readings(
    observations: DataFrame,
    location: str,
    *,
    station_col: str = STATION_COL,
    time_col: str = TIME_COL,
    value_col: str = VALUE_COL,
) -> DataFrame:
    """Readings of one station, reduced to time, station and the analysed value.

    The station is matched exactly and case-sensitively on its code; repeated
    rows and nulls are kept.  The filter is on the stored column itself, so it
    is pushed into the Parquet scan.
    """
    return observations.where(F.col(station_col) == F.lit(location)).select(
        time_col, station_col, value_col
    )


def daily_max(
    observations: DataFrame,
    *,
    station_col: str = STATION_COL,
    time_col: str = TIME_COL,
    value_col: str = VALUE_COL,
) -> DataFrame:
    """Highest reading per station and calendar day: ``(location, date, max_temperature)``.

    Nulls are ignored and an all-null day gives null; ``NaN`` ranks above every
    number; a null timestamp gives a null date, kept as one day per station.
    Repeated readings change nothing.
    """
    return observations.groupBy(
        F.col(station_col).alias("location"),
        F.to_date(F.col(time_col)).alias("date"),
    ).agg(F.max(value_col).alias("max_temperature"))


def chronological(daily: DataFrame) -> DataFrame:
    """Sort a daily series by date, then station, nulls first (a range shuffle).

    Only useful as the last step of an output that must be ordered; run
    labelling does its own per-station ordering and does not need it.
    """
    return daily.orderBy(F.col("date").asc_nulls_first(), F.col("location").asc_nulls_first())


def above(value: Column, limit: float | Column) -> Column:
    """Strict ``value > limit``; ``NaN`` counts as above, null as not above."""
    return F.coalesce(value > limit, F.lit(False))


def flag(condition: Column) -> Column:
    """A 0/1 integer flag from a boolean column (null gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def classify_days(
    daily: DataFrame, *, threshold: float = 25.0, tropical_threshold: float = 30.0
) -> DataFrame:
    """Add ``tropical_day`` and ``above_threshold`` 0/1 flags to a daily series."""
    value = F.col("max_temperature")
    return daily.select(
        "location",
        "date",
        "max_temperature",
        flag(above(value, tropical_threshold)).alias("tropical_day"),
        flag(above(value, threshold)).alias("above_threshold"),
    )


def warm_days(daily: DataFrame, *, threshold: float = 25.0) -> DataFrame:
    """Station-days whose daily maximum is strictly above ``threshold``."""
    return daily.where(above(F.col("max_temperature"), threshold))


def valid_days(daily: DataFrame) -> DataFrame:
    """Station-days usable for statistics: station, date and a real maximum.

    Drops null stations, null dates, and null or ``NaN`` maxima.
    """
    value = F.col("max_temperature")
    return daily.where(
        F.col("location").isNotNull()
        & F.col("date").isNotNull()
        & value.isNotNull()
        & ~F.isnan(value)
    )


# The daily-maximum series as SQL over an ``observations`` view.
DAILY_MAX_SQL = """
SELECT LOCATION AS location, CAST(DTG AS DATE) AS date, max(TX_DRYB_10) AS max_temperature
FROM observations GROUP BY 1, 2
"""

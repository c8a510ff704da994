"""Named jobs of the heatwave analysis over a stored observation table.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.  Parameters default to the usual criteria
(25 °C, 30 °C, five days, three tropical days) and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canicule.operators import daily as D
from canicule.operators import runs as R
from canicule.operators.heatwaves import detect_heatwaves, run_summaries_from_daily
from canicule.schema import DEFAULT_CRITERIA, HeatwaveCriteria
from canicule.sources.tables import read_observations

# The station analysed by the one-station jobs when no other is named.
DEFAULT_STATION = "W0000260"


def daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest reading per station and calendar day."""
    return D.daily_max(read_observations(spark, data_dir))


def heatwaves(
    spark: SparkSession, data_dir: str, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Every heatwave of every station."""
    return detect_heatwaves(read_observations(spark, data_dir), criteria)


def station_heatwaves(
    spark: SparkSession,
    data_dir: str,
    location: str = DEFAULT_STATION,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Heatwaves of one station, as the five-column report."""
    return detect_heatwaves(read_observations(spark, data_dir), criteria, location=location)


def station_readings(
    spark: SparkSession, data_dir: str, location: str = DEFAULT_STATION
) -> DataFrame:
    """One station's readings reduced to time, station and temperature."""
    return D.station_readings(read_observations(spark, data_dir), location)


def daily_series_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily-maximum series ordered by date, then station (nulls first)."""
    return D.chronological(daily_max(spark, data_dir))


def day_flags(
    spark: SparkSession, data_dir: str, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Daily maxima with warm and tropical 0/1 flags."""
    return D.classify_days(
        daily_max(spark, data_dir),
        threshold=criteria.threshold,
        tropical_threshold=criteria.tropical_threshold,
    )


def warm_days(
    spark: SparkSession, data_dir: str, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Station-days above the warm-day threshold."""
    return D.warm_days(daily_max(spark, data_dir), threshold=criteria.threshold)


def warm_day_gaps(
    spark: SparkSession, data_dir: str, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Each warm day with the station's previous warm day and the gap to it."""
    return R.day_gaps(warm_days(spark, data_dir, criteria))


def run_labels(
    spark: SparkSession, data_dir: str, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Warm days numbered by run within each station."""
    return R.label_runs(warm_day_gaps(spark, data_dir, criteria))


def run_summaries(
    spark: SparkSession, data_dir: str, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Every warm run of every station, before the heatwave criteria."""
    return run_summaries_from_daily(daily_max(spark, data_dir), criteria)


"""Readers for stored tables: observations, raw text lines, archives, requests.

Every reader takes the folder (or full path) to read, so the same jobs run on
any storage the session can reach.  Parquet scans keep Catalyst's column pruning
and predicate pushdown: callers select and filter on the returned DataFrame and
only the needed columns and row groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: the 17 observation fields, one row per reading."""
    return read_table(spark, data_dir, "observations")


def read_obs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fixed-width text as ``(path, line_number, line)`` rows."""
    return read_table(spark, data_dir, "obs_lines")


def read_obs_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery archives as ``(path, modificationTime, length, content)`` rows.

    This is the row shape of Spark's ``binaryFile`` source, so archive jobs
    accept either this table or :func:`canicule.sources.archives.read_archive_files`.
    """
    return read_table(spark, data_dir, "obs_archives")


def read_wave_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave requests: station (null for all) and the four criteria."""
    return read_table(spark, data_dir, "wave_requests")

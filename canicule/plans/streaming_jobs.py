"""Named streaming jobs over the stored observation table.

The observation table is read as a file stream, so the same job keeps running
as new reading files land beside it.  Store and checkpoint live in a folder per
job and source under the shared work folder; running a job again resumes from
its checkpoint and returns the same final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canicule.sources.storage import job_dir
from canicule.streaming import readings as ST


def observation_files(data_dir: str) -> str:
    """The observation table as a file stream reads it, be it one file or a folder of part files.

    A stream lists the contents of a plain path, which must be a folder; a pattern may also
    name a file.
    """
    return f"{data_dir.rstrip('/')}/observations.parque[t]"


def streaming_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maxima maintained from a stream of readings, late ones included."""
    base = job_dir(spark, "streaming_daily_max", data_dir)
    return ST.streaming_daily_max(
        spark, observation_files(data_dir), f"{base}/store", f"{base}/checkpoint"
    )


def streaming_heatwaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwaves kept current from a stream of readings."""
    base = job_dir(spark, "streaming_heatwaves", data_dir)
    return ST.streaming_heatwaves(
        spark, observation_files(data_dir), f"{base}/store", f"{base}/checkpoint"
    )


def streaming_warm_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm runs kept current from a stream of readings."""
    base = job_dir(spark, "streaming_warm_runs", data_dir)
    return ST.streaming_warm_runs(
        spark, observation_files(data_dir), f"{base}/store", f"{base}/checkpoint"
    )


def streaming_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading stored once from a stream with late copies."""
    base = job_dir(spark, "streaming_dedup_readings", data_dir)
    return ST.streaming_dedup(
        spark, observation_files(data_dir), f"{base}/table", f"{base}/checkpoint"
    )

"""Named jobs that serialise and store the heatwave report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canicule.operators.heatwaves import diff_report_runs
from canicule.plans.heatwave_jobs import heatwaves
from canicule.schema import DEFAULT_CRITERIA, HeatwaveCriteria
from canicule.sources.reports import (
    read_json_report,
    to_json_lines,
    write_json_report,
    write_partitioned_by_year,
)
from canicule.sources.storage import job_dir
from canicule.sources.tables import read_table


def json_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """The all-station report as JSON Lines: written to a folder, returned as text.

    Returns the written files read back as one ``value`` string per heatwave.
    """
    out_dir = out_dir or job_dir(spark, "json_report", data_dir)
    report = heatwaves(spark, data_dir, criteria)
    write_json_report(report, out_dir)
    return spark.read.text(out_dir)


def json_report_lines(
    spark: SparkSession, data_dir: str, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """The all-station report as JSON text rows, without writing files."""
    return to_json_lines(heatwaves(spark, data_dir, criteria))


def report_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Write the report as JSON Lines and read it back with the report schema."""
    out_dir = out_dir or job_dir(spark, "report_roundtrip", data_dir)
    report = heatwaves(spark, data_dir, criteria)
    write_json_report(report, out_dir)
    return read_json_report(spark, out_dir, report.columns)


def partitioned_report_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Write the report partitioned by year, replacing only the years written."""
    out_dir = out_dir or job_dir(spark, "partitioned_report_write", data_dir)
    return write_partitioned_by_year(heatwaves(spark, data_dir, criteria), out_dir)


def heatwave_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwaves added, removed or changed between two stored runs of the report."""
    return diff_report_runs(
        read_table(spark, data_dir, "report_before"), read_table(spark, data_dir, "report_after")
    )

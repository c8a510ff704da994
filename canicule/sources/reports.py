"""Report sinks: JSON Lines text and Parquet tables partitioned by year.

JSON objects carry the report columns in order, dates as ``yyyy-MM-dd``,
counts as integers and the maximum with its stored value; a NaN or infinite
maximum, which JSON has no number for, is the quoted string ``"NaN"`` or
``"Infinity"``.  Null values are left out.  Reading a
report folder back uses a fixed schema, so nothing is inferred and omitted
keys come back as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canicule.schema import REPORT_SCHEMA
from canicule.sources.storage import write_parquet


def to_json_lines(report: DataFrame) -> DataFrame:
    """One JSON object per report row, in a single ``value`` column."""
    return report.select(F.to_json(F.struct(*report.columns)).alias("value"))


def write_json_report(report: DataFrame, path: str) -> None:
    """Write the report as JSON Lines files in folder ``path``, replacing earlier output."""
    to_json_lines(report).write.mode("overwrite").text(path)


def report_schema(columns: Sequence[str]) -> T.StructType:
    """The report schema restricted to ``columns``, in that order."""
    fields = {f.name: f for f in REPORT_SCHEMA.fields}
    return T.StructType([fields[c] for c in columns])


def read_json_report(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a JSON Lines report folder with the report's names and types."""
    schema = report_schema(columns or [f.name for f in REPORT_SCHEMA.fields])
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def write_partitioned_by_year(report: DataFrame, path: str) -> DataFrame:
    """Write the report partitioned by the year of ``from_date``.

    Only the years present in ``report`` are replaced; other years already in
    the table stay.  Returns the whole table read back, ``year`` first.
    """
    with_year = report.withColumn("year", F.year("from_date"))
    table = write_parquet(
        with_year, path, partition_by=["year"], dynamic_partitions=True, schema=with_year.schema
    )
    return table.select("year", *report.columns)

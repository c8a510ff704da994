"""Named jobs over raw fixed-width text: scanning, layouts, parsing, loading.

The input is a line table ``(path, line_number, line)``: the stored
``obs_lines`` table here, or :func:`canicule.sources.text.read_text_files` over
files on storage.  Hidden and temporary files (base name starting with ``.`` or
``_``) are never loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canicule.operators.heatwaves import detect_heatwaves, reconcile_reports
from canicule.schema import DEFAULT_CRITERIA, OBSERVATION_COLUMNS, HeatwaveCriteria
from canicule.sources import fixed_width as FW
from canicule.sources import text as TX
from canicule.sources.observation_table import ObservationTable, latest_readings
from canicule.sources.storage import job_dir, write_parquet
from canicule.sources.tables import read_obs_lines, read_observations


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of all visible text files, comments dropped."""
    return TX.text_scan(read_obs_lines(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visible file's header line number and inferred column offsets."""
    lines = read_obs_lines(spark, data_dir).where(FW.is_visible(F.col("path")))
    return FW.file_layouts(lines)


def layout_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct layout with the files that use it.

    ``paths`` lists every file of the layout, sorted; the row of the most common
    layout is as long as the number of such files.
    """
    return (
        header_layouts(spark, data_dir)
        .groupBy("offsets")
        .agg(F.count(F.lit(1)).alias("file_count"), F.array_sort(F.collect_list("path")).alias("paths"))
    )


def fixed_width_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines cut into their seventeen stripped text cells."""
    return FW.split_lines(read_obs_lines(spark, data_dir))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line with its status, reason and typed fields."""
    return FW.parse_lines(read_obs_lines(spark, data_dir))


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable data lines as typed observations, with path and line number."""
    return FW.accepted(parsed_lines(spark, data_dir))


def malformed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell that cannot be read as its field's type."""
    return FW.malformed_cells(read_obs_lines(spark, data_dir))


def file_line_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file line counts by kind."""
    return TX.file_line_census(read_obs_lines(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once with identical content."""
    return TX.duplicate_files(read_obs_lines(spark, data_dir))


def strict_text_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations from text; any malformed cell fails the whole read."""
    return FW.strict_observations(read_obs_lines(spark, data_dir))


def load_parsed(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write every parsed line to ``<out_dir>/lines`` and return the accepted observations.

    The lines are written in one pass, accepted and rejected ones in partitions of their own;
    the table is replaced on every run.  :func:`written_lines` reads both sides.
    """
    return written_lines(parsed, out_dir).where("accepted").select(*OBSERVATION_COLUMNS)


def written_lines(parsed: DataFrame, out_dir: str) -> DataFrame:
    """The parsed lines, stored under ``<out_dir>/lines`` by ``accepted`` and read back."""
    marked = parsed.withColumn("accepted", F.col("status") == "ok")
    return write_parquet(marked, f"{out_dir}/lines", partition_by=["accepted"], schema=marked.schema)


def ingest_text_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load text lines into a typed observation table, quarantining bad lines."""
    out_dir = out_dir or job_dir(spark, "ingest_text_files", data_dir)
    return load_parsed(parsed_lines(spark, data_dir), out_dir)


def text_files_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """From raw text to the all-station heatwave report, written as a table."""
    out_dir = out_dir or job_dir(spark, "text_files_to_report", data_dir)
    observations = load_parsed(parsed_lines(spark, data_dir), out_dir)
    return write_parquet(detect_heatwaves(observations, criteria), f"{out_dir}/report")


def upsert_text_into_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge newly parsed text deliveries into the observation table, in place.

    The table in ``<out_dir>/observations`` starts from the stored observations on the first
    run; each later run merges its own texts into what is there.  Where texts repeat a
    station and time, the greatest path counts, then the greatest line number.  Bad lines are
    quarantined as in :func:`ingest_text_files`.
    """
    out_dir = out_dir or job_dir(spark, "upsert_text_into_observations", data_dir)
    table = ObservationTable(spark, f"{out_dir}/observations").open(read_observations(spark, data_dir))
    lines = written_lines(parsed_lines(spark, data_dir), out_dir)
    table.merge(latest_readings(lines.where("accepted"), ["path", "line_number"]))
    return table.read()


# Eight fields of a reading under names of their own, for files read by given offsets.
STATION_AIR_FIELDS = [
    ("measured_at", T.TimestampNTZType()),
    ("station", T.StringType()),
    ("station_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("flag", T.StringType()),
    ("air_temperature", T.DoubleType()),
]


def station_air_offsets(header: Column) -> Column:
    """Nine column offsets: columns are 24 characters wide where the header has its second
    name there, else, and in files without a header, 22."""
    width = F.when(F.instr(header, "LOCATION") == 25, 24).otherwise(22)
    return F.transform(F.sequence(F.lit(0), F.lit(len(STATION_AIR_FIELDS))), lambda i: i * width)


def fixed_width_by_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text read by given fields and offsets, so that files without a header load too."""
    parsed = FW.parse_lines(
        read_obs_lines(spark, data_dir), fields=STATION_AIR_FIELDS, offsets=station_air_offsets
    )
    return FW.accepted(parsed, columns=[name for name, _ in STATION_AIR_FIELDS])


def report_reconciliation(
    spark: SparkSession, data_dir: str, criteria: HeatwaveCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Heatwaves that differ between the typed table and the raw text deliveries.

    ``left`` is the report from the stored observation table, ``right`` the one
    rebuilt from the fixed-width text lines (parsed, bad lines left out); rows
    show heatwaves found by only one, or found by both with other extents.
    """
    typed = detect_heatwaves(read_observations(spark, data_dir), criteria)
    texts = detect_heatwaves(FW.accepted(parsed_lines(spark, data_dir)), criteria)
    return reconcile_reports(typed, texts)

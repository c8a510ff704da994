"""Streaming ingestion of deliveries as they land in a folder, each exactly once.

The file stream source records in its checkpoint which files each micro-batch
read, so after a restart finished files are not read again and an unfinished
batch is replayed with the same files.  Every batch writes its lines to
a partition named by the batch id, replacing that
partition on a replay: the tables end up holding each file's rows once.
Hidden and temporary names (starting with ``.`` or ``_``) are skipped by the
file listing itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from canicule.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from canicule.sources import fixed_width as FW
from canicule.sources.archives import ARCHIVE_FILES, archive_text
from canicule.sources.text import count_lines, counted_headers, number_lines
from canicule.streaming.readings import run_to_completion

QUARANTINE_COLUMNS = ["line_number", "line", "status", "reason"]

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _write_parsed(parsed: DataFrame, keys: list[str], out: str, batch_id: int) -> None:
    """Write a batch in one pass, accepted and rejected lines in partitions of their own."""
    parsed.select(
        *keys, *QUARANTINE_COLUMNS, *OBSERVATION_COLUMNS, (F.col("status") == "ok").alias("accepted")
    ).write.mode("overwrite").partitionBy("accepted").parquet(f"{out}/lines/batch={batch_id}")


def _ingest_text_batch(scanned: DataFrame, batch_id: int, out: str) -> None:
    """Read the files twice: to count their lines and find their headers, and to parse them."""
    ordered = scanned.withColumn("_id", F.monotonically_increasing_id())
    counts = count_lines(ordered)
    layouts = FW.file_layouts(counted_headers(counts)).select("path", "offsets")
    lines = FW.attach_layouts(FW.spread(number_lines(ordered, counts=counts)), layouts, ["path"])
    _write_parsed(FW.parse_lines(lines, ["path"]), ["path"], out, batch_id)


def _ingest_archive_batch(archives: DataFrame, batch_id: int, out: str) -> None:
    keys = ["archive", "member"]
    _write_parsed(FW.parse_lines(archive_text(archives), keys), keys, out, batch_id)


def read_loaded(spark: SparkSession, out: str) -> DataFrame:
    """The observation table written by an ingestion stream (empty before the first batch)."""
    schema = StructType([*OBSERVATION_SCHEMA, StructField("accepted", BooleanType())])
    try:
        return spark.read.schema(schema).parquet(f"{out}/lines").where("accepted").select(*OBSERVATION_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], OBSERVATION_SCHEMA)


def ingest_text_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, *, available_now: bool = True
) -> DataFrame:
    """Load fixed-width text files landing under ``landing`` (any depth) into ``out``.

    Files are read line by line and split like any text source; each batch
    numbers its files' lines exactly (see :func:`canicule.sources.text.number_lines`).
    A file arrives whole, so a batch always holds all of its lines.  Returns the
    observation table written so far.
    """
    files = (
        spark.readStream.option("recursiveFileLookup", True)
        .text(landing, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
    )
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _ingest_text_batch(batch, batch_id, out)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_to_completion(query)
    return read_loaded(spark, out)


def read_archive_stream(spark: SparkSession, landing: str) -> DataFrame:
    """``.tgz`` deliveries landing under ``landing`` (any depth) as a stream of archive rows."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", ARCHIVE_FILES)
        .option("recursiveFileLookup", True)
        .load(landing)
    )


def ingest_archive_stream(
    archives: DataFrame, out: str, checkpoint: str, *, available_now: bool = True
) -> DataFrame:
    """Load a stream of archive rows (path, content) into ``out``, members read in place.

    The rows come from :func:`read_archive_stream` or from a stored archive table.
    """
    writer = archives.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _ingest_archive_batch(batch, batch_id, out)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_to_completion(query)
    return read_loaded(archives.sparkSession, out)

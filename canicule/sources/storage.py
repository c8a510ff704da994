"""Where jobs write, and how: shared work folders and replace-on-rerun writes.

Jobs that produce tables write them under the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster), in a subfolder per
job.  Writes replace earlier output, so a rerun never duplicates rows, and the
returned DataFrame reads the written files back: later steps start from stored
data instead of recomputing the whole lineage, and a lost executor costs only
the re-read of files.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session that names none gets a fresh temporary folder; a
    cluster session must name one on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage for job output"
            )
        root = tempfile.mkdtemp(prefix="canicule-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A job's folder under the shared root: ``<root>/canicule/<parts...>``."""
    return "/".join([shared_root(spark), "canicule", *parts])


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of ``job`` reading from ``source``: one per job and source, so
    runs over different inputs never mix their output."""
    readable = re.sub(r"[^A-Za-z0-9]+", "_", source).strip("_")
    return work_dir(spark, job, f"{readable}-{hashlib.sha256(source.encode()).hexdigest()[:8]}")


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    dynamic_partitions: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there; read it back.

    With ``dynamic_partitions`` only the partitions present in ``df`` are
    replaced and the others stay as they are.  With a ``schema`` nothing is inferred on
    reading back, so a table without any rows can be partitioned too.
    """
    writer = df.write.mode("overwrite")
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    return (reader.schema(schema) if schema else reader).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back from there.

    Used where a plan reads the same intermediate result more than once (a
    daily series feeding both a cut and a filter, say): the result is computed
    once and its lineage is cut, so a lost executor costs a re-read, not a
    recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder of the session's shared folder, and read back.

    Unlike a checkpoint it comes back with a known size and with small files packed
    together, so joins can broadcast a small table and the next shuffle has few map
    tasks.  A checkpoint is better where later joins use its partitioning.
    """
    return write_parquet(df, work_dir(df.sparkSession, "steps", uuid.uuid4().hex), schema=df.schema)


def write_turn(df: DataFrame, folder: str, turn: int) -> None:
    """Write a small table as version ``turn``, beside the version before it.

    Versions take two folders by turns, so the one being replaced is never the one in force.
    """
    df.withColumn("turn", F.lit(turn)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{turn % 2}")


def latest_turn(spark: SparkSession, folder: str, schema: str) -> tuple[int, DataFrame]:
    """The newest version of a table written by :func:`write_turn`: its number and rows.

    Without any it is -1 and no rows.  A version that was not written to its end has no rows
    and does not count, so tables kept this way must never be empty.
    """
    found = -1, spark.createDataFrame([], schema)
    for slot in (0, 1):
        try:
            rows = spark.read.schema(f"{schema}, turn int").parquet(f"{folder}/{slot}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        turn = rows.agg(F.max("turn")).first()[0]
        if turn is not None and turn > found[0]:
            found = turn, rows.drop("turn")
    return found

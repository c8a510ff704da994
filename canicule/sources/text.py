"""Raw text files as line tables, and checks on them before loading.

A line table has one row per line: the file key (``path``), the 1-based
``line_number`` and the ``line`` exactly as stored, carriage returns included.
:func:`read_text_files` builds one from files on storage; stored line tables
(``obs_lines``) have the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicule.functions.cells import strip_ws
from canicule.sources.fixed_width import is_comment, is_header, is_visible
from canicule.sources.storage import stored


def count_lines(raw: DataFrame) -> DataFrame:
    """Lines per split, with the header lines apart, from one read of the files.

    ``raw`` is as for :func:`number_lines`.  Each split has a row for its lines that are no
    headers, with a null ``header``, and one for each different header line: how many lines
    (``_n``) and the first one's id.  The table is small and stored.
    """
    header = F.when(is_header(F.col("line")), F.col("line")).alias("header")
    return stored(
        raw.groupBy("path", "_block", header).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    )


def counted_headers(counts: DataFrame) -> DataFrame:
    """The header lines in :func:`count_lines`, as a line table.

    ``line_number`` is a pair that orders the lines of a file as their numbers do.
    """
    return counts.where(F.col("header").isNotNull()).select(
        "path", F.struct("_block", "_first_id").alias("line_number"), F.col("header").alias("line")
    )


def number_lines(
    raw: DataFrame, broadcast_limit: int = 200_000, counts: DataFrame | None = None
) -> DataFrame:
    """File line numbers for lines read split by split.

    ``raw`` holds ``path``, ``_block`` (the split's start offset in the file),
    ``_id`` (``monotonically_increasing_id()`` taken right after the scan) and
    ``line``.  Within a split, lines arrive in file order with consecutive ids;
    every line belongs to exactly one split.  A small table of per-split line
    counts, summed in split order per file, gives each split's first line
    number; it is stored, counted and broadcast below ``broadcast_limit``
    splits, so the lines themselves are never shuffled.  With the ``counts`` of
    :func:`count_lines` the files are not read for it.
    """
    if counts is None:
        counts = raw.select("path", "_block", F.lit(1).alias("_n"), F.col("_id").alias("_first_id"))
    splits = counts.groupBy("path", "_block").agg(
        F.sum("_n").alias("_n"), F.min("_first_id").alias("_first_id")
    )
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = stored(
        splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
            "path", "_block", "_first_id", "_offset"
        )
    )
    if starts.count() <= broadcast_limit:
        starts = F.broadcast(starts)
    return raw.join(starts, ["path", "_block"]).select(
        "path",
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_number"),
        "line",
    )


def scan_lines(files: DataFrame) -> DataFrame:
    """Attach file path, split start and scan order to the rows of a text scan."""
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into a line table ``(path, line_number, line)``.

    Files are read line by line and split like any text source, so a file of
    any size spreads over many tasks; line numbers come from
    :func:`number_lines`.  Lines end at line feeds only, so carriage returns
    stay in the line, as stored.  Spark's listing skips names starting with
    ``.`` or ``_`` and decompresses ``.gz`` files.
    """
    files = spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n")
    return number_lines(scan_lines(files))


def text_scan(lines: DataFrame) -> DataFrame:
    """Data lines of visible files: comments (``#`` first) and hidden files dropped.

    Blank and short lines are kept, as are lines of files without a header.
    """
    return lines.where(is_visible(F.col("path")) & ~is_comment(F.col("line"))).select(
        "path", "line_number", "line"
    )


def file_line_census(lines: DataFrame) -> DataFrame:
    """Per-file line counts by kind, hidden and temporary files included.

    ``total_lines = comment_lines + blank_lines + data_lines``; ``header_lines``
    counts comment lines matching the header rule; ``crlf_lines`` those ending
    with a carriage return.
    """
    line = F.col("line")
    comment = is_comment(line)
    blank = ~comment & (strip_ws(line) == F.lit(""))
    counts = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(comment).alias("comment_lines"),
        F.count_if(is_header(line)).alias("header_lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(line.endswith("\r")).alias("crlf_lines"),
    )
    return counts.select(
        "path",
        (~is_visible(F.col("path"))).alias("skipped"),
        "total_lines",
        "comment_lines",
        "header_lines",
        "blank_lines",
        (F.col("total_lines") - F.col("comment_lines") - F.col("blank_lines")).alias("data_lines"),
        "crlf_lines",
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once with identical content.

    Files are first grouped by a content fingerprint (line count and two
    independent order-sensitive hash sums), a pure aggregate with no per-file
    collection.  Every member of a group is then compared line by line with the
    group's smallest path, so a hash collision can never report a false copy.
    Returns ``path``, ``first_path`` and ``copies`` (at least 2).
    """
    h1 = F.xxhash64(F.col("line_number"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_number"), F.lit("fingerprint")).cast("bigint")
    prints = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    groups = (
        prints.groupBy("n", "h1", "h2")
        .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("candidates"))
        .where(F.col("candidates") >= 2)
    )
    members = prints.join(groups, ["n", "h1", "h2"]).select("path", "first_path", "n", "h1", "h2")
    # Only the lines of files that others may copy take part in the comparison.
    first_lines = lines.select(
        F.col("path").alias("first_path"), "line_number", F.col("line").alias("first_line")
    ).join(groups.select("first_path"), "first_path", "left_semi")
    matched = (
        lines.join(members.select("path", "first_path", "n"), "path")
        .join(first_lines, ["first_path", "line_number"])
        .where(F.col("line") == F.col("first_line"))
        .groupBy("path", "first_path", "n")
        .agg(F.count(F.lit(1)).alias("same"))
        .where(F.col("same") == F.col("n"))
        .select("path", "first_path")
    )
    verified = matched.join(members.select("path", "h1", "h2"), "path")
    sizes = verified.groupBy("first_path", "h1", "h2").agg(F.count(F.lit(1)).alias("copies"))
    return (
        verified.join(sizes, ["first_path", "h1", "h2"])
        .where(F.col("copies") >= 2)
        .select("path", "first_path", "copies")
    )

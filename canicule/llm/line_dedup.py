"""Remove passages that repeat across documents, found by content-defined line chunks.

A rolling hash over the hashes of consecutive lines chooses where chunks begin or end; a
chunk then runs on, or back, to the nearest line that brings it to ``min_words`` words.
Both ends depend only on the lines of the chunk itself, so inserting or deleting text
elsewhere never shifts them.  A chunk found in several documents stays in the one
with the smallest id and is cut from the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.llm.text import map_texts
from canicule.sources.storage import stored

MIN_WORDS = 50
MASK = (1 << 64) - 1


def line_chunks(text: str, min_words: int, spacing: int) -> Iterator[tuple[int, int, bytes]]:
    """``(first line, end line, digest of the bytes)`` of each chunk of a text.

    From every chosen line one chunk runs on, and one back, to the nearest line that brings it to
    ``min_words`` words.  With all lines chosen, the chunks inside a run of lines cover the whole run.
    """
    lines = text.split("\n")
    words = [len(line.split()) for line in lines]
    if sum(words) < min_words:
        return
    hashes = [int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest()) for line in lines]

    def chosen(line: int, inner: int) -> bool:
        """Whether a chunk has its edge at ``line``; ``inner`` is the next line inside."""
        if not words[line] or words[line] >= min_words:
            return words[line] > 0
        return (hashes[line] + (hashes[inner] << 8) & MASK) % spacing == 0

    found = set()
    total, end = 0, 0
    for first in range(len(lines)):
        while end < len(lines) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        if chosen(first, first + 1):
            found.add((first, end))
        total -= words[first]
    total, first = 0, 0
    for last in range(len(lines)):
        total += words[last]
        while total - words[first] >= min_words:
            total -= words[first]
            first += 1
        if total >= min_words and chosen(last, last - 1):
            found.add((first, last + 1))
    for first, end in sorted(found):
        yield first, end, hashlib.blake2b("\n".join(lines[first:end]).encode(), digest_size=16).digest()


def chunk_table(
    docs: DataFrame, min_words: int = MIN_WORDS, spacing: int = 1, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every chunk of every document: ``(id, first, end, digest)``."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (key, *chunk)
                for key, text in zip(batch["id"].to_pylist(), batch["text"], strict=True)
                for chunk in line_chunks(text.as_py(), min_words, spacing)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch["id"].type, pa.int32(), pa.int32(), pa.binary()), strict=True)],
                ["id", "first", "end", "digest"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null"
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(source, chunks, f"id {kind}, first int, end int, digest binary")


def repeated_chunks(chunks: DataFrame) -> DataFrame:
    """Per document, the line ranges whose chunk also stands in a document with a smaller id."""
    first_seen = (
        chunks.groupBy("digest").agg(F.min("id").alias("kept_in"), F.max("id").alias("last")).where("kept_in < last")
    )
    return (
        chunks.join(first_seen, "digest")
        .where("id > kept_in")
        .groupBy("id")
        .agg(F.collect_set(F.struct("first", "end")).alias("ranges"))
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, spacing: int = 1, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``removed_lines`` (int), which
    replaces a column of that name.

    Whole lines go; the remaining lines keep their order and bytes.  A passage is a run
    of lines with at least ``min_words`` words.  Every row stays: a text that only
    repeats others becomes empty, null and short texts are unchanged, and so are rows
    without an id.  Rows that share an id count as one document, so they keep each
    other's text.  ``spacing`` thins the chunk edges to one line in so many: less to
    shuffle, but passages shorter than a few chunks may be missed.

    Chunks travel as 128-bit digests of their bytes, about a hundredth of the text; only
    the final cut brings the texts together with their line ranges.
    """
    ranges = repeated_chunks(stored(chunk_table(docs, min_words, spacing, id_col=id_col, text_col=text_col)))
    packed = docs.select(F.struct("*").alias("row")).join(ranges, F.col("row")[id_col] == F.col("id"), "left")
    lines = F.split(F.col("row")[text_col], "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("ranges", lambda r: (r["first"] <= i) & (i < r["end"])))
    text = F.when(F.col("ranges").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("ranges").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return packed.select(
        *(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"),
        removed.alias("removed_lines"),
    )

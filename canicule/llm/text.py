"""Words of whole Arrow columns at once, for the numeric operators.

A column of texts becomes one flat array of word codes with the start of each
text, so numpy works on a few million words per call instead of one text at a
time.  Character classes are ASCII byte tables applied to the raw UTF-8 buffer:
bytes of non-ASCII characters are never touched, so they stay valid text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARKS_BOUND = "67108864b"

WHITE_SPACE = b"\t\n\v\f\r "

# Texts handled per numpy call, in bytes; bounds the working memory of a task.
SLICE_BYTES = 4 << 20


# Texts that Spark hands to a Python function at a time, in bytes, or one text if that is longer.
BATCH_BYTES = 8 << 20


def map_texts(rows: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` with batches bounded by their size, not by their rows alone.

    Ten thousand long texts at a time, Spark's default, would take much of an executor's
    memory beside its heap.  The bound then holds for the session, unless that has its own.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_SETTING) == SPARKS_BOUND:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return rows.mapInArrow(function, schema)


def byte_table(separators: bytes, lower: bool = True) -> bytes:
    """A translation table: separators become a space, A-Z optionally a-z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = range(97, 123)
    for b in separators:
        table[b] = 32
    return bytes(table)


# Words are runs of anything but white space.
SPACED = byte_table(WHITE_SPACE)
# Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Flat words of several texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per distinct word, the same on every machine."""
        return hash_strings(self.vocabulary)

    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def hash_strings(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.asarray(values.to_pylist(), dtype=object), categorize=False)


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """``texts`` (null: empty) with every byte mapped through ``table``."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = b"" if data is None else memoryview(data)[offsets[0] : offsets[-1]].tobytes().translate(table)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer((offsets - offsets[0]).astype(np.int32)), pa.py_buffer(raw)
    )


def split_words(texts: pa.Array, table: bytes) -> Words:
    """The words of each text after mapping its bytes through ``table``."""
    if not len(texts):
        return Words(np.empty(0, np.int64), np.zeros(1, np.int64), pa.array([], pa.string()))
    lists = pc.split_pattern(translated(texts, table), " ")
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    vocabulary = coded.dictionary
    real = codes != pc.index(vocabulary, "").as_py()
    kept = np.concatenate([[0], np.cumsum(real)])
    ends = np.asarray(lists.offsets).astype(np.int64)
    return Words(codes[real], kept[ends - ends[0]], vocabulary)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces whose texts in ``column`` take about ``limit`` bytes, or one text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(piece)) + 1
    for start, end in zip([0, *edges], [*edges, len(piece)], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def crc_bucket(key: str, buckets: int) -> Column:
    """crc32 of the key written as text, modulo ``buckets``; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % buckets

"""Group spelling variants: words one edit apart, each led by a much more frequent one.

Two words are near if one inserted, deleted or replaced character makes them equal: their
lengths differ by one at most, and common prefix and common suffix together reach the longer
word's length minus one.  So one of the two covers at least half of the longer word, and near words share that half.  Words
are dealt by it, and small groups are packed into blocks.  Numpy then compares block pairs
as dense matrices of padded code points.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.llm.text import slices
from canicule.sources.storage import written

# Letters of the Latin-1 range, as bytes of that encoding.
LETTERS = re.compile(rb"[A-Za-z\xC0-\xFF]+")

# Words of small groups that are compared together.
BLOCK_WORDS = 256
# Larger groups are cut into tiles, and each pair of tiles is a group of its own.
TILE_WORDS = 4096
# Code points that one comparison of two blocks may hold.
DENSE_SIZE = 1 << 20


def text_words(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, word, n)``: each document's distinct words, A-Z lower-cased, with their counts.

    Words are runs of Latin letters up to U+00FF.  A null text has none.  Rows that share an
    id are counted each by itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, counts, sizes = [], [], []
                for text in pc.fill_null(part["text"], "").to_pylist():
                    found = Counter(LETTERS.findall(text.encode("latin-1", "replace").lower()))
                    words += found
                    counts += found.values()
                    sizes.append(len(found))
                ids = part["id"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                texts = pa.array(b"\n".join(words).decode("latin-1").split("\n") if words else [], pa.string())
                yield pa.RecordBatch.from_arrays([ids, texts, pa.array(counts, pa.int64())], ["id", "word", "n"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, word string, n long").withColumnRenamed("id", id_col)


def code_points(words: list[str], width: int) -> np.ndarray:
    """One row of ``width`` code points per word, zeros after its end."""
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def near_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(a, b)``, a < b, of words exactly one edit apart."""
    sizes = np.array([len(w) for w in words])
    # One column more than the longest word: there every comparison ends.
    width = int(sizes.max(initial=0)) + 1
    forward, backward = code_points(words, width), code_points([w[::-1] for w in words], width)
    tile = max(1, min(len(words), int((DENSE_SIZE / width) ** 0.5)))
    found = []
    for i in range(0, len(words), tile):
        for j in range(i, len(words), tile):
            a, b = slice(i, i + tile), slice(j, j + tile)
            covered = 0
            for points in (forward, backward):
                same = points[a, None] == points[None, b]
                same[..., -1] = False
                covered = covered + np.argmin(same, axis=2)
            longer = np.maximum(sizes[a, None], sizes[None, b])
            alike = np.abs(sizes[a, None] - sizes[None, b]) <= 1
            # Equal words agree to the last column from both sides.
            differ = covered < 2 * (width - 1)
            found.append(np.argwhere(alike & differ & (covered >= longer - 1)) + (i, j))
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    a, b = pairs[pairs[:, 0] < pairs[:, 1]].T
    return a, b


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs, both ways, of words sorted by group; whole groups are packed into blocks."""
    held: list[pa.RecordBatch] = []
    size = 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
        a, b = near_pairs(words)
        left, right = np.append(a, b), np.append(b, a)
        texts = pa.array(words, pa.string())
        return pa.RecordBatch.from_arrays([texts.take(pa.array(left)), texts.take(pa.array(right)), pa.array(counts[right])], ["word", "near", "near_n"])

    last = None
    for batch in batches:
        groups = batch["group"].to_numpy()
        edges = np.flatnonzero(np.diff(groups)) + 1
        for start, end in zip([0, *edges], [*edges, len(groups)], strict=True):
            if end == start:
                continue
            if size >= BLOCK_WORDS and groups[start] != last:
                yield block()
                held, size = [], 0
            held.append(batch.slice(start, end - start))
            size += end - start
            last = groups[start]
    if held:
        yield block()


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two of ``words(word, n)`` one edit apart, both ways.

    ``words`` holds each word once.
    """
    length = F.length("word")
    # A word meets near ones of its own length or less, and those that are one longer.
    keys = []
    for longer in (length, length + 1):
        half = F.floor(longer / 2).cast("int")
        keys += [
            F.struct(longer.alias("longer"), F.lit(True).alias("start"), F.substring("word", F.lit(1), half).alias("half")),
            F.struct(longer.alias("longer"), F.lit(False).alias("start"), F.substring("word", length - half + 1, half).alias("half")),
        ]
    dealt = written(words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.longer", F.xxhash64("key").alias("group")))
    sizes = written(dealt.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    tiles = F.ceil(F.col("size") / TILE_WORDS)
    mine = F.pmod(F.xxhash64("word"), tiles)
    pairs = dealt.join(sizes, "group").select(
        "word", "n", "longer", "group", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other")
    )
    # Words of like length come together, so that few code points are padding.
    group = F.xxhash64("group", F.least("mine", "other"), F.greatest("mine", "other"))
    units = pairs.select("word", "n", "longer", group.alias("group")).repartition("group").sortWithinPartitions("longer", "group")
    return units.select("word", "n", "group").mapInArrow(_compare, "word string, near string, near_n long").distinct()


def follow(links: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``links(word, form)`` ends up by following forms.

    Forms must not run in circles.  Each round doubles the way that a root has gone.
    """
    roots = written(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root")
        if further.isEmpty():
            return roots
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Each word with its more frequent spelling, from counted ``words(word, n)``.

    Counts of repeated words are added up; words that are null, shorter than ``min_length``
    characters or rarer than ``min_count`` are left out.  Returns word, ``form`` (the most
    frequent near word, ties by code points, if at least ``ratio`` times as frequent, else
    null), ``root`` (where following forms ends), n, ``n_near`` and ``form_n``.
    """
    counted = written(
        words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )
    best = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    leads = -F.col("best.less") >= ratio * F.col("n")
    formed = written(
        counted.join(best, "word", "left").select(
            "word",
            "n",
            F.when(leads, F.col("best.form")).alias("form"),
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

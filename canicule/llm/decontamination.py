"""Find benchmark passages inside documents, and cut them out.

Words are runs of digits, letters and non-ASCII characters, lower-cased in A-Z.  Every
window of ``window`` consecutive words of a benchmark item is searched (a shorter item
is one window) in an FM-index of each shard of documents.  A stretch of a document
that holds a word unknown to the benchmark cannot match, so the index covers only the
runs of known words that are long enough for a window; this loses no occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.llm.fm_index import FmIndex
from canicule.llm.text import ALPHANUMERIC, map_texts, slices, split_words

WINDOW = 10
# Characters of benchmark text searched per pass; each pass sends one such block to every task.
BLOCK_CHARS = 2_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "hits struct<n_words:long,starts:array<int>,ends:array<int>,items:array<string>>"


class Windows:
    """The search windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.vocabulary = words.vocabulary
        counts = np.diff(words.starts)
        per_item = np.where(counts == 0, 0, np.maximum(counts - window + 1, 1))
        self.item = np.repeat(np.arange(len(items)), per_item)
        first = np.arange(per_item.sum()) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        self.lengths = np.minimum(counts, window)[self.item]
        at = (words.starts[:-1][self.item] + first)[:, None] + np.arange(window)
        codes = np.append(words.codes, np.zeros(window, np.int64))
        self.patterns = np.where(np.arange(window) < self.lengths[:, None], codes[at], 0) + 1  # 0: any other word
        self.names = [name for name, _ in items]

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(words per text, first word, end word, window)``; positions count through all texts."""
        words = split_words(texts, ALPHANUMERIC)
        none = np.empty(0, np.int64)
        counts = np.diff(words.starts)
        if not len(self.item) or not len(words.codes):
            return counts, words.starts, none, none, none
        known = pc.fill_null(pc.index_in(words.vocabulary, value_set=self.vocabulary), -1).to_numpy() + 1
        symbols = known[words.codes].astype(np.int64)
        new_run = np.append(True, (symbols[1:] == 0) | (symbols[:-1] == 0))
        new_run[words.starts[:-1][counts > 0]] = True
        run = np.cumsum(new_run) - 1
        kept = np.flatnonzero((symbols > 0) & (np.bincount(run)[run] >= self.lengths.min()))
        if not len(kept):
            return counts, words.starts, none, none, none
        # Runs are set apart by one 0.
        place = np.arange(len(kept)) + np.append(0, np.cumsum(np.diff(run[kept]) != 0))
        sequence, origin = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
        sequence[place], origin[place] = symbols[kept], kept
        index = FmIndex(sequence, len(self.vocabulary) + 1)
        first, end = index.search(self.patterns, self.lengths)
        found = end - first
        window = np.repeat(np.arange(len(found)), found)
        rows = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + first[window]
        start = origin[index.locate(rows)]
        return counts, words.starts, start, start + self.lengths[window], window


def merged(starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """Overlapping or touching spans joined, in order."""
    first, last = [], []
    for start, end in sorted(zip(starts, ends, strict=True)):
        if last and start <= last[-1]:
            last[-1] = max(last[-1], end)
        else:
            first.append(start)
            last.append(end)
    return first, last


def _search(windows: Windows, text_col: str):
    """Add what a block of windows finds to the ``hits`` of each row."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.append_column("text", pc.struct_field(batch["row"], text_col))
            for part in slices(flat, "text"):
                counts, text_starts, start, end, window = windows.occurrences(part["text"])
                hits = part["hits"].to_pylist()
                text = np.searchsorted(text_starts, start, side="right") - 1
                order = np.argsort(text, kind="stable")
                edges = np.append(np.flatnonzero(np.diff(text[order], prepend=-1)), len(order))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    at = order[a:b]
                    i = int(text[at[0]])
                    names = {windows.names[k] for k in np.unique(windows.item[window[at]])} - {None}
                    offset = text_starts[i]
                    spans = merged(
                        hits[i]["starts"] + (start[at] - offset).tolist(), hits[i]["ends"] + (end[at] - offset).tolist()
                    )
                    hits[i] = {"starts": spans[0], "ends": spans[1], "items": sorted(names | {*hits[i]["items"]})}
                hits = [h | {"n_words": int(n)} for h, n in zip(hits, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(hits, part["hits"].type)], ["row", "hits"]
                )

    return search


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(row, hits)`` for every row of ``docs``: the row as a struct, and what was found in it.

    ``hits`` has ``n_words``, the merged word spans ``starts`` and ``ends`` (end exclusive)
    and the distinct ``items`` that occur, as sorted strings.  Null texts have no words;
    an item without an id is searched but not named.  The benchmark is sent to the tasks in
    blocks of bounded size, one pass over the documents per block.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("name"), F.col(item_text_col).alias("text")).where(
        "text is not null"
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    empty = "named_struct('n_words', 0L, 'starts', array(), 'ends', array(), 'items', array())"
    found = docs.select(F.struct("*").alias("row"), F.expr(empty).cast(HITS.removeprefix("hits ")).alias("hits"))
    schema = found.schema
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        found = map_texts(found, _search(Windows([tuple(r) for r in part], window), text_col), schema)
    return found


def without_spans(text: str | None, starts: list[int], ends: list[int]) -> str | None:
    """``text`` without the words of the given spans and what stands between them."""
    if text is None:
        return None
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in zip(starts, ends, strict=True):
        kept.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, *, text_col: str = "text", **columns: str
) -> DataFrame:
    """``docs`` with every benchmark passage cut from the text; all rows and columns stay."""
    found = find_benchmark_passages(docs, benchmark, window, text_col=text_col, **columns)
    cut = F.udf(without_spans, "string", useArrow=True)
    hit = F.when(F.size("hits.starts") > 0, F.col("row")[text_col])  # null elsewhere: no text is sent for nothing
    text = F.coalesce(cut(hit, "hits.starts", "hits.ends"), F.col("row")[text_col])
    return found.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))

"""Score documents for quality: random-indexing word vectors and a small network.

Every word has a sparse random index vector; its word vector is the sum of the index
vectors of its neighbours in all documents.  A document is the mean of its word
vectors and of the index vectors of its punctuation, with a few measures of repetition
and shape.  A two-layer network learns from labelled documents, and a temperature
fitted on documents that it did not learn from calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from canicule.llm.text import ALPHANUMERIC, Words, byte_table, map_texts, mix, slices, split_words
from canicule.sources.storage import stored

# Labelled documents that the model learns from, at most; chosen by a hash of their id.
MAX_SAMPLE = 12_000
# Word vectors: one per bucket of words.
BUCKETS = 1 << 15
WIDTH = 64
# Texts turned into vectors per numpy call, in bytes; each of their words has a row of WIDTH numbers.
VECTOR_BYTES = 1 << 18
NEIGHBOURS = 2
SYMBOLS = byte_table(bytes(b for b in range(128) if chr(b).isalnum()) + b"\t\n\v\f\r " + bytes(range(128, 256)))
UPPER = byte_table(bytes(b for b in range(256) if not 65 <= b <= 90), lower=False)


def index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 per bucket, the same everywhere."""
    return np.random.RandomState(7).choice([-1, 0, 1], (BUCKETS, WIDTH), p=[0.05, 0.9, 0.05]).astype(np.float32)


def _buckets(words: Words) -> np.ndarray:
    return (mix(words.hashes()) % np.uint64(BUCKETS)).astype(np.int64)[words.codes]


def _sum_by(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Rows summed by key, into an array of ``size`` rows."""
    total = np.zeros((size, rows.shape[1]), np.float32)
    if len(keys):
        if (np.diff(keys) < 0).any():  # words come in the order of their texts
            order = np.argsort(keys, kind="stable")
            keys, rows = keys[order], rows[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        total[keys[first]] = np.add.reduceat(rows, first)
    return total


def context_sums(texts: pa.Array, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the words in ``texts``, and for each the summed index vectors of the words around them."""
    words = split_words(texts, ALPHANUMERIC)
    bucket, text = _buckets(words), words.text_of_word()
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    # Small integers keep the rows short; the last row stands for a neighbour beyond the text.
    short = np.vstack([index, np.zeros((1, WIDTH))]).astype(np.int8)
    around = np.zeros((len(bucket), WIDTH), np.int8)
    for k in range(1, NEIGHBOURS + 1):
        together = text[k:] == text[:-k]
        before, after = np.full((2, len(bucket)), BUCKETS)
        before[k:][together] = bucket[:-k][together]
        after[:-k][together] = bucket[k:][together]
        around += short[before[order]]
        around += short[after[order]]
    bucket = bucket[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    if not len(first):
        return bucket, np.zeros((0, WIDTH), np.float32)
    return bucket[first], np.add.reduceat(around.astype(np.float32), first)


def word_vectors(docs: DataFrame, *, text_col: str = "text") -> np.ndarray:
    """One vector of length 1 per bucket of words, from the neighbours of its words in all ``docs``.

    Each task sums its own texts; the partial sums then meet by bucket, so the driver gets one
    row per bucket however many tasks there are.
    """

    def sums(total: np.ndarray) -> pa.RecordBatch:
        found = np.flatnonzero(total.any(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array([row.tobytes() for row in total[found]], pa.binary())], ["bucket", "sums"]
        )

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((BUCKETS, WIDTH), np.int64)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                bucket, around = context_sums(part["text"], index)
                total[bucket] += around.astype(np.int64)
        yield sums(total)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, WIDTH), np.int64)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["sums"].to_pylist()), np.int64).reshape(-1, WIDTH)
            np.add.at(total, batch["bucket"].to_numpy(), rows)
        yield sums(total)

    kind = "bucket int, sums binary"
    partial = map_texts(docs.select(F.col(text_col).alias("text")), contexts, kind)
    vectors = np.zeros((BUCKETS, WIDTH))
    for row in partial.repartition("bucket").mapInArrow(merged, kind).collect():
        vectors[row["bucket"]] = np.frombuffer(row["sums"], np.int64)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def document_vectors(texts: pa.Array, word_vectors: np.ndarray, index: np.ndarray) -> np.ndarray:
    """One row per text; an empty or null text has zeros throughout."""
    words, symbols = split_words(texts, ALPHANUMERIC), split_words(texts, SYMBOLS)
    count, text = np.diff(words.starts), words.text_of_word()
    per_word = np.maximum(count, 1)[:, None]
    pooled = _sum_by(text, word_vectors[_buckets(words)], len(texts)) / per_word
    marks = _sum_by(symbols.text_of_word(), index[_buckets(symbols)], len(texts)) / per_word
    same = np.append(False, (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1]))[: len(text)]
    pairs = np.unique(text * (len(words.vocabulary) + 1) + words.codes) // (len(words.vocabulary) + 1)
    upper = np.diff(split_words(texts, UPPER).starts)
    shape = np.stack(
        [
            np.log1p(count),
            np.bincount(text, same, len(texts)) / per_word[:, 0],
            np.bincount(pairs, minlength=len(texts)) / np.sqrt(per_word[:, 0]),
            np.bincount(pairs, minlength=len(texts)) / per_word[:, 0],
            np.diff(symbols.starts) / per_word[:, 0],
            upper / per_word[:, 0],
        ],
        axis=1,
    )
    return np.hstack([pooled, marks, shape]).astype(np.float32)


@dataclass
class QualityModel:
    """A fitted model; ``layers`` is None where the labels held fewer than two classes."""

    word_vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...] | None
    temperature: float
    share: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((rows - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality per row."""
        if self.layers is None:
            return np.full(len(rows), self.share)
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -40, 40)))


def train_layers(rows: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on the log loss, with weight decay."""
    random = np.random.RandomState(11)
    layers = [
        random.normal(0, (2 / rows.shape[1]) ** 0.5, (rows.shape[1], hidden)),
        np.zeros(hidden),
        random.normal(0, (1 / hidden) ** 0.5, hidden),
        np.zeros(()),
    ]
    mean, square = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    step = 0
    for _ in range(epochs):
        for at in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 128)):
            w1, b1, w2, b2 = layers
            active = np.maximum(rows[at] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ w2 + b2, -40, 40))) - labels[at]) / len(at)
            back = np.outer(error, w2) * (active > 0)
            slopes = [rows[at].T @ back + 1e-4 * w1, back.sum(0), active.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                rate = 0.002 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                layers[k] = layers[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return tuple(layers)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_sample: int = MAX_SAMPLE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Learn from the documents that ``labels(id_col, label_col)`` names, ``max_sample`` at most.

    The word vectors come from all of ``docs``; the network and its temperature from the sample.
    Only vectors of fixed size reach the driver: the summed word vectors and one row per
    sampled document.  Labels other than 0 and 1 are ignored.
    """
    index, vectors = index_vectors(), word_vectors(docs, text_col=text_col)
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "label").repartition(8))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", VECTOR_BYTES):
                rows = document_vectors(part["text"], vectors, index)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in rows], pa.binary()), part["label"]], ["row", "label"]
                )

    found = sample.mapInArrow(pooled, "row binary, label int").collect()
    target = np.array([r["label"] for r in found], np.float64)
    if len(set(target)) < 2:
        share = (target.sum() + 1) / (len(target) + 2)
        return QualityModel(vectors, np.zeros(1), np.ones(1), None, 1.0, share)
    rows = np.stack([np.frombuffer(r["row"], np.float32) for r in found]).astype(np.float64)
    order = np.lexsort((rows[:, 0], rows[:, -1]))  # the same order however the rows arrived
    order = order[np.random.RandomState(3).permutation(len(order))]
    centre, spread = rows.mean(0), rows.std(0) + 1e-3
    checked, learned = order[: len(order) // 5], order[len(order) // 5 :]
    layers = train_layers((rows[learned] - centre) / spread, target[learned])
    model = QualityModel(vectors, centre, spread, layers, 1.0, target.mean())
    logits = model.logits(rows[checked])
    model.temperature = min(
        np.geomspace(0.5, 10, 60), key=lambda t: np.logaddexp(0, np.where(target[checked] == 1, -1, 1) * logits / t).sum()
    )
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, text_col: str = "text") -> DataFrame:
    """``(row, score)`` for every row of ``docs``: the row as a struct and its probability of
    good quality.  A null text is scored as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors()
        for batch in batches:
            flat = batch.append_column("text", pc.struct_field(batch["row"], text_col))
            for part in slices(flat, "text", VECTOR_BYTES):
                rows = document_vectors(part["text"], model.word_vectors, index)
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(model.scores(rows))], ["row", "score"])

    packed = docs.select(F.struct("*").alias("row"))
    return map_texts(packed, score, StructType([*packed.schema, StructField("score", DoubleType())]))

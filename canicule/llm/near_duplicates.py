"""Group near-copies: weighted-Jaccard signatures, bands, exact verification.

A text is the multiset of its five-word shingles (lower case A-Z, split at white
space).  BagMinHash draws a Poisson process per shingle over its discretised weight,
so two signatures agree in each component with probability equal to the multiset
Jaccard similarity.  Texts that agree in a whole band are candidates, and the exact
similarity of their multisets decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule.llm.text import SPACED, map_texts, mix, slices, split_words
from canicule.operators.components import connected_components
from canicule.sources.storage import stored, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4
# Power of the number of texts that a text meets in its buckets, by which it is drawn as pivot.
FAVOUR = 8
# Words of 64 bits in the filter that drops texts without candidates before they are moved.
FILTER_WORDS = 1 << 19
# Members of a bucket that its largest component does not hold.
OUTSIDE = "component != largest"

U64 = np.uint64
GOLDEN = U64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text index, shingle hash, count)`` of every distinct shingle, ordered by text.

    A text of fewer than five words, also an empty one, is one shingle of all its words.
    """
    words = split_words(texts, SPACED)
    hashes = np.append(mix(words.hashes())[words.codes], U64(0))
    starts, ends = words.starts[:-1], words.starts[1:]
    per_text = np.maximum(ends - starts - SHINGLE_WORDS + 1, 1)
    owner = np.repeat(np.arange(len(per_text)), per_text)
    first = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text) + starts[owner]
    value = np.zeros(len(first), U64)
    for k in range(SHINGLE_WORDS):
        word = np.where(first + k < ends[owner], first + k, len(hashes) - 1)
        value = mix(value * GOLDEN + hashes[word] + U64(k + 1))
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]))
    at = np.flatnonzero(new)
    return owner[at], value[at], np.diff(np.append(at, len(value)))


def bag_minhash(owner: np.ndarray, value: np.ndarray, count: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The ``texts`` x ``size`` signature matrix of weighted shingles.

    The weight axis is cut at 1, 2, 4, 8 ...; each interval below a shingle's weight
    has its own Poisson process of points (time, component, level), the same for every
    text that holds the shingle.  A point counts if its level is within the weight; a
    component keeps its earliest point.  Processes run forward only while they can
    still beat the latest component of their text.
    """
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(value)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    text, weight = owner[element], count[element]
    seed = mix(value[element] + level.astype(U64) * GOLDEN)
    below = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    rate = np.maximum(below, 1)
    time = np.zeros(len(element))
    earliest = np.full(texts * size, np.inf)
    while len(text):
        seed = mix(seed + GOLDEN)
        time = time - np.log((seed >> U64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / rate
        point = mix(seed ^ GOLDEN)
        counts = below + 1 + ((point >> U64(32)) % rate.astype(U64)).astype(np.int64) <= weight
        component = ((point & U64(0xFFFFFFFF)) % U64(size)).astype(np.int64)
        np.minimum.at(earliest, (text * size + component)[counts], time[counts])
        going = time < earliest.reshape(texts, size).max(axis=1)[text]
        text, weight, seed, below, rate, time = (x[going] for x in (text, weight, seed, below, rate, time))
    return earliest.reshape(texts, size)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per text and band."""
    parts = signatures.astype(np.float32).view(np.uint32).astype(U64).reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=U64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * GOLDEN + parts[:, :, k])
    return keys.view(np.int64)


def _list_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int64()))


def banded(texts: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``(id, node, size, bands)`` of ``texts(id, node, text)``: shingles in all, one key per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, value, count = shingles(part["text"])
                keys = band_keys(bag_minhash(owner, value, count, len(part), bands * rows), bands)
                total = np.bincount(owner, count, len(part)).astype(np.int64)
                lists = _list_column(keys.ravel(), np.arange(0, keys.size + 1, bands))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["node"], pa.array(total), lists], ["id", "node", "size", "bands"]
                )

    kind = texts.schema["id"].dataType.simpleString()
    return map_texts(
        texts.select("id", "node", "text"), sign, f"id {kind}, node binary, size long, bands array<long>"
    )


def multisets(texts: DataFrame) -> DataFrame:
    """``(node, items)``: each text's shingles as a set, the k-th repeat of one hashed with k,
    so that set overlap of the items is multiset overlap of the shingles."""

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, value, count = shingles(part["text"])
                repeat = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                each = mix(np.repeat(value, count) + repeat.astype(U64) * GOLDEN).view(np.int64)
                starts = np.append(0, np.cumsum(np.bincount(owner, count, len(part)))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["node"], _list_column(each, starts)], ["node", "items"])

    return map_texts(texts.select("node", "text"), items, "node binary, items array<long>")


def similar(pairs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs(u, v)`` whose multiset Jaccard similarity is at least ``threshold``."""
    left = items.select(F.col("node").alias("u"), F.col("items").alias("left_items"))
    right = items.select(F.col("node").alias("v"), F.col("items").alias("right_items"))
    shared = F.size(F.array_intersect("left_items", "right_items"))
    both = F.size("left_items") + F.size("right_items") - shared
    return pairs.join(right, "v").join(left, "u").where(shared >= threshold * both).select("u", "v")


def near_links(signed: DataFrame, texts: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(node, component)`` of the texts that have near-copies.

    ``signed(id, node, size, bands)`` has one row per distinct text, ``texts(id, node, text)``
    the texts themselves.

    Within a band's bucket every text is first compared with the bucket's smallest node.
    Where that leaves several components, the texts outside the largest one are compared with
    one pivot of it, another in every bucket and round: a dense group of copies grows
    together at one comparison per text and bucket.  Pivots are drawn among the texts whose
    buckets are the fullest: in a group of texts edited apart from one original those are the
    least edited, which even the most edited ones still resemble.  Once pivots find little
    more, the texts still apart are compared wherever they share one of their rarest shingles,
    which similar texts always do (``rare_shingles``); there too pivots go first.  So no link
    between candidates is lost, and neither a group of copies nor the many texts around one
    common passage are expanded into all pairs.
    """
    buckets = signed.select("id", "node", "size", F.explode("bands").alias("bucket"))
    shared = (
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("texts"))
        .where("first < last")
    )
    members = written(buckets.join(shared.drop("last"), "bucket"))
    nodes = written(members.groupBy("node").agg(F.first("id").alias("id"), F.sum("texts").alias("met")))
    drawn_from = written(members.select("bucket", "node", "size").join(nodes.select("node", "met"), "node"))
    items = stored(multisets(_possibly_in(texts, nodes)).dropDuplicates(["node"]))

    to_first = members.where("node > first").select(F.col("first").alias("u"), F.col("node").alias("v")).distinct()
    components = connected_components(similar(to_first, items, threshold))
    components = _grown(drawn_from, components, items, threshold)

    apart = _apart(drawn_from, components, 0).select("node").distinct()
    rare = rare_shingles(items.join(apart, "node", "left_semi"), threshold)
    rare = written(rare.join(nodes.select("node", "met"), "node"))
    components = _grown(rare, components, items, threshold)
    apart = written(_apart(rare, components, 0))
    one, other = apart.where(OUTSIDE).alias("one"), apart.alias("other")
    most_shared = F.least("one.remaining", "other.remaining")
    rest = (
        one.join(other, "bucket")
        .where("one.component != other.component")
        .where(most_shared >= threshold * (F.col("one.size") + F.col("other.size") - most_shared))
        .select(*_pair("one.node", "other.node"))
        .distinct()
    )
    return _joined(components, similar(rest, items, threshold))


def _possibly_in(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``texts`` whose ``(node, id)`` is in ``nodes``, and perhaps a few others.

    ``nodes`` become a bitmap of bounded size that goes to the texts (a Bloom filter with one
    hash), so no text is shuffled to find out that nothing resembles it.
    """
    slot = F.pmod(F.xxhash64("node", "id"), F.lit(FILTER_WORDS * 64))
    word, bit = F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(slot % 64 as int))")
    bitmap = nodes.select(word, slot.alias("slot")).groupBy("word").agg(F.bit_or(bit).alias("bits"))
    placed = texts.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6))
    return placed.join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0).select(texts.columns)


def _grown(members: DataFrame, components: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """``components`` after comparing texts outside their bucket's largest component with pivots of
    it, round by round, until a round links few of them."""
    for step in itertools.count():
        apart = _apart(members, components, step).where(F.expr(OUTSIDE) & _comparable("size", "pivot.size", threshold))
        pairs = written(apart.select(*_pair("node", "pivot.node")).distinct())
        found = written(similar(pairs, items, threshold))
        links = found.count()
        if links:
            components = _joined(components, found)
        if links * 20 <= pairs.count():
            return components


def rare_shingles(items: DataFrame, threshold: float) -> DataFrame:
    """``(bucket, node, size, remaining)``: the rarest shingles of each text of ``items(node, items)``.

    All texts order their shingles alike, from rare to common, and ``remaining`` counts those
    from this one on.  Two texts share nothing before their first common shingle, so its
    smaller ``remaining`` bounds their overlap: a pair is similar only if that bound is.  The
    shingles of a passage that many texts hold come last and bring no pairs together.
    """
    each = items.select("node", F.size("items").alias("size"), F.explode("items").alias("bucket"))
    texts = each.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    from_common = Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("bucket"))
    return (
        each.join(texts, "bucket")
        .withColumn("remaining", F.row_number().over(from_common))
        .where(F.col("remaining") >= threshold * F.col("size"))
        .drop("texts")
    )


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after joining those that ``links(u, v)`` connect."""
    return connected_components(components.select(F.col("node").alias("u"), F.col("component").alias("v")).union(links))


def _comparable(a: str, b: str, threshold: float) -> Column:
    """Whether two multisets of these sizes can be similar enough."""
    return F.least(a, b) >= threshold * F.greatest(a, b)


def _pair(a: str, b: str) -> tuple[Column, Column]:
    return F.least(a, b).alias("u"), F.greatest(a, b).alias("v")


def _apart(members: DataFrame, components: DataFrame, step: int) -> DataFrame:
    """The members of buckets that hold several components, with the bucket's largest component
    and a pivot of it that changes with ``step``."""
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    chance = (F.pmod(F.xxhash64("node", "bucket", F.lit(step)), F.lit(1 << 30)) + 1) / (1 << 30)
    drawn = F.struct((-F.log(chance) / F.pow("met", F.lit(FAVOUR))).alias("draw"), "node", "size")
    largest = (
        placed.groupBy("bucket", "component")
        .agg(F.count("*").alias("rows"), F.min(drawn).alias("pivot"))
        .groupBy("bucket")
        .agg(F.max(F.struct("rows", "component", "pivot")).alias("top"), F.count("*").alias("components"))
        .where("components > 1")
        .select("bucket", F.col("top.component").alias("largest"), F.col("top.pivot").alias("pivot"))
    )
    return placed.join(largest, "bucket")


def text_key(text: Column) -> Column:
    """16 bytes that name a text; equal exactly for equal texts (null: empty)."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def _classed(docs: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """``(id, node, class_id, class_size, kept)`` per row of ``docs``; ``kept(no_id, id, node)``
    names the one text of the class that stands for all."""
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "node", text_key(F.col("text"))
    )
    signed = stored(banded(keyed))
    # Of equal texts, the row with the smallest id stands for all.
    chosen = signed.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = signed.join(chosen.select("node", "id"), ["node", "id"], "left_semi").dropDuplicates(["node"])
    components = near_links(distinct, keyed, threshold)
    placed = chosen.join(components, "node", "left").select(
        "node", "id", "copies", F.coalesce("component", "node").alias("component")
    )
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "node")
    classes = placed.groupBy("component").agg(
        F.min("id").alias("class_id"), F.sum("copies").alias("class_size"), F.min(first).alias("kept")
    )
    # Classes meet their texts first and the rows after that, so copies spread by text.
    texts = placed.select("node", "component").join(classes, "component").drop("component")
    return signed.select("id", "node").join(texts, "node")


def near_duplicate_groups(
    docs: DataFrame, threshold: float = SIMILARITY, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` (the smallest id of its group) and ``class_size``.

    Documents are grouped when a chain of texts, each at least ``threshold`` similar to
    the next, connects them; equal texts always are.  A text without a near-copy is a
    group of its own; null texts count as empty and all empty texts are one group.  Rows
    without an id take part, and a group of only such rows has a null ``class_id``.
    Repeated rows are each returned.
    """
    classed = _classed(docs, threshold, id_col, text_col)
    return classed.select(F.col("id").alias(id_col), "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``docs`` per group of near-copies: that with the smallest id.

    Rows are told apart by id and text, so one that shares only its id with a near-copy stays.
    Rows without an id stay where their group has no other; a repeated row stays once.
    """
    key = F.struct("id", "node").alias("key")
    rest = F.col("node") != F.col("kept.node")
    later = ~F.col("id").eqNullSafe(F.col("kept.id"))
    copies = _classed(docs, threshold, id_col, text_col).where(rest | later).select(key).distinct()
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("node"))
    keyed = packed.select("row", key)
    return keyed.join(copies, "key", "left_anti").dropDuplicates(["key"]).select("row.*")

"""Mix documents of weighted sources into a training stream of fixed-length blocks.

The words of each source form one long stream, packed into blocks.  Every source gets
as many slots as its target needs; slots are dealt to the output shards at random, so
each shard's counts per source are multinomial, and a pseudorandom permutation of the
source's block numbers says which block fills which slot.  A source is thus used evenly:
no block is taken again before all others were.

Everything is DataFrame work on word counts; texts are only read to write the mix out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule.sources.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"
# So many words that writing the mix takes from a text at a time.
STRIDE = 64
# Up to so many words, each with the white space after it; the first of all also has what
# stands before it.
STRETCH = r"(?:\A[\x20\x09-\x0D]+)?(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){1,%d}"
BLOCK_WORDS = 1024
# Slots per output shard.
SHARD_SLOTS = 4096
# Documents per step of the running sums, and slots made from one row.
GROUP_ROWS = 8192
SEED = 17
# Rounds of the pseudorandom permutation.
ROUNDS = 32


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5, cap: float = 2.0
) -> DataFrame:
    """``(source, source_size, target, source_no)`` from ``sizes(source, size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``budget`` times all words by weight.  A target stops at ``cap`` times its source's
    words; what it would get beyond goes to the others by weight, until none is above.
    There is one row per source, so its windows see sources, never documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(in_order)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn - 1) % len(weights) + 1)
    weighed = sources.select("source", "source_size", turn.alias("source_no"), weight.alias("weight")).withColumn(
        "most", cap * F.col("source_size")
    )
    # With the sources sorted by the share at which they fill up, the level is what a weight of
    # one gets once all earlier sources are full; it peaks at the first source that is not.
    earlier = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    rest = budget / cap * F.sum("most").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        weighed.withColumn("level", rest / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"), "source_no")
    )


def permuted(number: Column, count: Column, seed: int) -> Column:
    """``number`` under a pseudorandom permutation of 0 .. ``count`` - 1.

    Each round pairs every number with another and swaps some of the pairs, as a hash of
    the pair decides, so the work per number does not depend on ``count``.
    """

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit(seed), turn), count) - x, count)
        return F.when(F.xxhash64(F.greatest(x, partner), turn, F.lit(seed)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number.cast("long"), swap)


def row_key(*columns: str) -> Column:
    """One string for each different row of ``columns``; equal rows share it."""
    fields = [F.coalesce(F.concat(F.lit("="), F.md5(F.col(c).cast("string"))), F.lit("-")) for c in columns]
    return F.md5(F.concat(*fields))


def source_streams(docs: DataFrame, *, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``(row, id, source, size, start)``: each document's words and where they begin in its source.

    ``row`` is the :func:`row_key` of its id, source and text, by which the documents of a source are
    ordered.  Running sums go in two steps, over groups of about ``GROUP_ROWS`` documents and
    over the groups, so a source with most of the documents is still spread over many tasks.
    """
    size = F.when(F.col(text_col).isNull(), 0).otherwise(F.regexp_count(text_col, F.lit(WORD))).cast("long")
    row = row_key(id_col, source_col, text_col)
    sizes = stored(
        docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    )
    groups = 1 + sizes.count() // GROUP_ROWS
    grouped = sizes.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        grouped.groupBy("source", "part")
        .agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grouped.withColumn("upto", F.sum("size").over(within))
        .join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
        .select("row", "id", "source", "size", (F.col("base") + F.col("upto") - F.col("size")).alias("start"))
    )


def mix_plan(streams: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Which words go where: ``(shard, slot, source_no, row, start, first, end)``.

    One row per stretch of a document's words (``first`` to ``end``, exclusive) in an output
    slot.  ``start`` is the document's place in its source.  Blocks of a source differ in length by
    one word at most.
    """
    numbered = targets.withColumn("blocks", F.ceil(F.col("source_size") / block_words)).where("source_size > 0")

    def edge(block: Column) -> Column:
        return F.floor(block * F.col("source_size") / F.col("blocks"))

    pieces = (
        streams.where("size > 0")
        .join(numbered, streams["source"].eqNullSafe(numbered["source"]))
        .select(
            "row", "start", "size", "source_no", "source_size", "blocks",
            F.explode(
                F.sequence(
                    F.greatest(F.floor(F.col("start") * F.col("blocks") / F.col("source_size")) - 1, F.lit(0)),
                    F.least(
                        F.floor((F.col("start") + F.col("size")) * F.col("blocks") / F.col("source_size")) + 1,
                        F.col("blocks") - 1,
                    ),
                )
            ).alias("block"),
        )
        .withColumn("block_start", edge(F.col("block")))
        .withColumn("from_word", F.greatest("start", "block_start"))
        .withColumn("to_word", F.least(F.col("start") + F.col("size"), edge(F.col("block") + 1)))
        .where("from_word < to_word")
        .drop("source_size", "blocks")
    )
    tasks = int(streams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots_needed = F.ceil(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    all_slots = F.sum("needed").over(Window.partitionBy())
    slots = (
        numbered.withColumn("needed", slots_needed)
        .withColumn("shards", F.ceil(all_slots / SHARD_SLOTS).cast("long"))
        .where("needed > 0")
        .withColumn("batch", F.explode(F.expr(f"sequence(0, (needed - 1) div {GROUP_ROWS})")))
        # A fixed number of tasks: the few rows here become very many below.
        .repartition(tasks, "source_no", "batch")
        .withColumn(
            "slot", F.explode(F.expr(f"sequence(batch * {GROUP_ROWS}, least(needed, (batch + 1) * {GROUP_ROWS}) - 1)"))
        )
        .select(
            "source_no",
            "slot",
            F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
            permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), seed).alias("block"),
            # The last slot takes only what its source's target still lacks.
            F.round(F.col("target") - F.col("slot") * F.col("source_size") / F.col("blocks")).cast("long").alias("open"),
        )
    )
    return (
        # Spark takes the slots for as few rows as they were made from, and would broadcast them.
        slots.hint("merge").join(pieces, ["source_no", "block"])
        .withColumn("to_word", F.least("to_word", F.col("block_start") + F.col("open")))
        .where("from_word < to_word")
        .select(
            "shard", "slot", "source_no", "row", "start",
            (F.col("from_word") - F.col("start")).alias("first"),
            (F.col("to_word") - F.col("start")).alias("end"),
        )
    )


def mixed_sizes(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = 1.5,
    cap: float = 2.0,
    block_words: int = BLOCK_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes of each row: ``id_col``, ``size``, ``source_size``, ``target``, ``taken``.

    A null or empty text has no words and gives none; a null source is a source of its own.
    """
    streams = stored(source_streams(docs, id_col=id_col, text_col=text_col, source_col=source_col))
    targets = stored(source_targets(streams, weights, budget, cap))
    plan = mix_plan(streams, targets, block_words)
    taken = plan.groupBy("source_no", "start").agg(F.sum(F.col("end") - F.col("first")).alias("words"))
    placed = streams.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    words = F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).cast("long")
    return placed.join(taken, ["source_no", "start"], "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", words.alias("taken")
    )


def mixed_texts(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = 1.5,
    cap: float = 2.0,
    block_words: int = BLOCK_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: ``(shard, slot, source, id_col, first_word, text)``.

    The texts of a (shard, source, slot), in the order of their words, make one block; words
    keep the white space around them.  Rows without an id or source, and rows that share an
    id, are mixed like all others.
    """
    docs = docs.select(id_col, text_col, source_col)
    streams = stored(source_streams(docs, id_col=id_col, text_col=text_col, source_col=source_col))
    targets = stored(source_targets(streams, weights, budget, cap))
    plan = mix_plan(streams, targets, block_words).select("row", "shard", "slot", "first", "end")
    texts = (
        docs.withColumn("row", row_key(id_col, source_col, text_col))
        .dropDuplicates(["row"])
        .withColumn("stretches", F.regexp_extract_all(text_col, F.lit(STRETCH % STRIDE), F.lit(0)))
        .drop(text_col)
    )
    first, end = F.col("first"), F.col("end")
    before = F.floor(first / STRIDE)
    # The stretches that hold the words wanted, then those words of them.
    near = F.array_join(F.slice("stretches", (before + 1).cast("int"), (F.ceil(end / STRIDE) - before).cast("int")), "")
    inside = F.regexp_extract_all(F.col("near"), F.lit(STRETCH % 1), F.lit(0))
    wanted = F.array_join(F.slice(inside, (first % STRIDE + 1).cast("int"), (end - first).cast("int")), "")
    return (
        texts.join(plan, "row")
        .select("shard", "slot", source_col, id_col, "first", "end", near.alias("near"))
        .select("shard", "slot", source_col, id_col, first.alias("first_word"), wanted.alias(text_col))
    )

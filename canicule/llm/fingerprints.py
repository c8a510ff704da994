"""I-Match fingerprints over randomised lexicons.

The lexicon holds the terms whose document frequency lies in a band: neither the words of
every text nor those of a few.  It is cut into random subsets of falling density; each
subset hashes the distinct terms that a text shares with it.  Dense subsets change with
any edit, sparse ones survive most, so the share of equal hashes tells how alike two
texts are, whatever their length.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule.sources.storage import stored

# Terms in at least this share of all texts, and at most that one, form the lexicon.  The
# lower bound also bounds its size: a lexicon term fills at least that share of all texts.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.2
# Subset i keeps one lexicon term in 2 ** DENSITIES[i].
DENSITIES = tuple(d for d in range(1, 9) for _ in range(3))
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def distinct_terms(text: Column) -> Column:
    """64-bit hashes of the distinct words of a text, A-Z in lower case."""
    return F.transform(F.array_distinct(F.split(F.lower(text), SEPARATORS)), lambda t: F.xxhash64(t))


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE, *, text_col: str = "text") -> DataFrame:
    """``(term)``: hashes of the terms within the band of document frequency.

    At most (mean distinct terms of a text) / ``least`` terms qualify, so the lexicon can be
    sent to every task however many documents there are.
    """
    total = docs.count()
    return (
        docs.select(F.explode(distinct_terms(F.col(text_col))).alias("term"))
        .groupBy("term")
        .count()
        .where((F.col("count") >= max(2, least * total)) & (F.col("count") <= max(2, most * total)))
        .select("term")
    )


def subset_hashes(texts: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, hashes)`` per row of ``texts(*keys, text)``: one hash per subset, 0 where the
    text has none of its terms.  ``keys`` must name a row.  A text with terms in no subset, such
    as one of a single common word, has the hash of all its terms in each.

    The hash of a set of terms is the exclusive or of their hashes: the same in any order, so
    nothing is sorted, and combined within each task before anything is shuffled.
    """

    def subset_hash(i: int, density: int) -> Column:
        drawn = F.xxhash64("term", F.lit(i))
        chosen = (F.col("term") != 0) & (F.shiftrightunsigned(drawn, 64 - density) == 0)
        return F.coalesce(F.bit_xor(F.when(chosen, drawn)), F.lit(0))

    marked = terms.union(terms.sparkSession.range(1).select("id"))  # term 0 keeps texts without any other
    own = F.concat(F.array(F.lit(0).cast("long")), distinct_terms(F.col("text")))
    real = F.filter("own", lambda term: (term != 0) & (term != F.xxhash64(F.lit(""))))
    every = F.aggregate(real, F.lit(0).cast("long"), lambda total, term: total.bitwiseXOR(F.xxhash64(term)))
    found = (
        texts.select(*keys, own.alias("own"))
        .select(*keys, "own", every.alias("every"))  # before the explosion: once a text, not once a term
        .select(*keys, "every", F.explode_outer("own").alias("term"))
        .join(F.broadcast(marked), "term")
        .groupBy(*keys)
        .agg(F.first("every").alias("every"), *(subset_hash(i, density).alias(f"h{i}") for i, density in enumerate(DENSITIES)))
    )
    hashes = F.array(*(f"h{i}" for i in range(len(DENSITIES))))
    unmarked = F.forall(hashes, lambda h: h == 0)
    return found.select(*keys, F.when(unmarked, F.array_repeat("every", len(DENSITIES))).otherwise(hashes).alias("hashes"))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the share of subsets with equal hashes, among those that either text has terms
    in; sparser subsets weigh more, as they tell more.  Texts without any terms are alike."""
    used, same = F.lit(0.0), F.lit(0.0)
    for i, density in enumerate(DENSITIES):
        used += F.when((a[i] != 0) | (b[i] != 0), float(2**density)).otherwise(0.0)
        same += F.when((a[i] == b[i]) & (a[i] != 0), float(2**density)).otherwise(0.0)
    return F.when(used == 0, 1.0).otherwise(same / used)


def printed(hashes: Column) -> Column:
    """The fingerprint as text."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "-")


def following(rows: DataFrame, step: int = 4096) -> DataFrame:
    """``rows(id, node, ...)`` with ``next``, the ``(id, node)`` that follows in descending order;
    the first row follows the last.

    Whole-number ids are cut into ranges of ``step``: the order within a range needs that range
    only, and one row per range links the ranges.  Rows without an id come last.
    """
    row = F.struct("id", "node")
    ranged = rows.withColumn("range", F.floor(F.coalesce("id", F.lit(-(2**62))) / step))
    heads = ranged.groupBy("range").agg(F.max(row).alias("head"))
    all_down = Window.orderBy(F.desc("range"))
    top = F.first("head").over(all_down)
    linked = heads.select("range", F.coalesce(F.lead("head").over(all_down), top).alias("beyond"))
    down = Window.partitionBy("range").orderBy(F.desc("id"), F.desc("node"))
    return (
        ranged.withColumn("next", F.lead(row).over(down))
        .join(linked, "range")
        .withColumn("next", F.coalesce("next", "beyond"))
        .drop("range", "beyond")
    )


def edit_resistance(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's fingerprint, and how it compares with an edited text and with another one.

    The edited text has its last half (rounded down, in code points) replaced by as much of the
    start of the next document in descending order of ids.  Returns ``id_col``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` (likeness to the
    edited text) and ``near_next`` (to the next document).  Null texts are empty; repeated rows
    count as one document in the order and are each returned.
    """
    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    keyed = keyed.withColumn("node", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))
    keyed = keyed.withColumn("known_id", F.coalesce("id", F.lit(-(2**62))))  # joins need a value
    rows = stored(keyed.groupBy("id", "known_id", "node", F.length("text").cast("long").alias("n_chars")).count())
    linked = stored(
        following(rows).withColumn("next_id", F.coalesce("next.id", F.lit(-(2**62)))).withColumn("next_node", F.col("next.node")).drop("next")
    )
    terms = stored(lexicon(keyed))

    texts = keyed.select("known_id", "node", "text").dropDuplicates(["known_id", "node"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = linked.select(
        F.col("next_id").alias("known_id"), F.col("next_node").alias("node"),
        F.col("known_id").alias("for_id"), F.col("node").alias("for_node"), half.alias("half"),
    )
    starts = texts.join(wanted, ["known_id", "node"]).select(
        F.col("for_id").alias("known_id"), F.col("for_node").alias("node"), "half",
        F.substring("text", F.lit(1), F.col("half")).alias("start"),
    )
    kept = F.substring("text", F.lit(1), F.length("text") - F.col("half"))
    pairs = texts.join(starts, ["known_id", "node"]).withColumn("edited", F.concat(kept, "start"))
    versions = F.array(
        F.struct(F.lit("").alias("sha"), F.col("text").alias("text")),
        F.struct(F.sha2("edited", 256).alias("sha"), F.col("edited").alias("text")),
    )
    both = pairs.select("known_id", "node", F.inline(versions))
    prints = stored(subset_hashes(both, terms, ["known_id", "node", "sha"]))
    own = prints.where("sha = ''").select("known_id", "node", F.col("hashes").alias("own"))
    edited = prints.where("sha != ''").select("known_id", "node", "sha", F.col("hashes").alias("edited"))
    others = own.select(F.col("known_id").alias("next_id"), F.col("node").alias("next_node"), F.col("own").alias("other"))
    return (
        linked.join(own, ["known_id", "node"])
        .join(edited, ["known_id", "node"])
        .join(others, ["next_id", "next_node"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))))
        .select(
            F.col("id").alias(id_col),
            "n_chars",
            F.col("sha").alias("edited_sha256"),
            printed(F.col("own")).alias("fingerprint"),
            printed(F.col("edited")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited")).alias("near_edited"),
            likeness(F.col("own"), F.col("other")).alias("near_next"),
        )
    )

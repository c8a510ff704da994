"""A Merkle manifest of a dataset: one root for all rows, and a witness for each.

Rows are leaves of one tree per group (a language, say), in the order of a key; the groups'
roots, in order, are leaves of the tree above.  A node is the SHA-256 of its children's hex
digests written one after the other: two of them, or one where the last is left over.  A
leaf's witness lists its sibling at each level, so whoever holds a row, its witness and the
root can check the row without the other data.

Witnesses are built incrementally.  Leaves are appended in order to a row of open subtrees.
Each leaf of an open subtree holds a partial witness, and when the subtree's sibling
completes, the sibling's root extends it.  Aligned blocks of leaves are appended side by
side on the cluster; the roots of the blocks are then appended in the same way, block by
block, until each tree has one root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from canicule.sources.storage import stored, written

# A block has up to 2 ** BLOCK_LEVELS leaves, which one call appends.
BLOCK_LEVELS = 12


def row_hash(*fields: Column) -> Column:
    """The leaf of a row: each field as ``-`` if null, else its UTF-8 length, ``:`` and value."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def append_leaves(hashes: list[str], height: int) -> tuple[str, list[list[str]]]:
    """The root of a tree of ``height`` levels over ``hashes``, and each leaf's witness.

    A witness entry is the sibling's hash after ``L`` or ``R``, the side where the sibling
    stands, or empty where the node has none.
    """
    witnesses: list[list[str]] = [[] for _ in hashes]
    open_trees: list[tuple[int, int, str]] = []  # (level, first leaf, root), largest first

    def join(left: tuple[int, int, str], first: int, end: int, root: str) -> str:
        for witness in witnesses[left[1] : first]:
            witness.append("R" + root)
        for witness in witnesses[first:end]:
            witness.append("L" + left[2])
        return sha256((left[2] + root).encode()).hexdigest()

    for leaf, root in enumerate(hashes):
        level, first = 0, leaf
        while open_trees and open_trees[-1][0] == level:
            left = open_trees.pop()
            root, first, level = join(left, first, leaf + 1, root), left[1], level + 1
        open_trees.append((level, first, root))
    level, first, root = open_trees.pop()
    while level < height:
        if open_trees and open_trees[-1][0] == level:
            left = open_trees.pop()
            root, first = join(left, first, len(hashes), root), left[1]
        else:
            for witness in witnesses[first:]:
                witness.append("")
            root = sha256(root.encode()).hexdigest()
        level += 1
    return root, witnesses


def _append_block(block: pa.Table) -> pa.Table:
    """Witnesses of one block's leaves; the block's root stands in the first row alone."""
    block = block.sort_by("index")
    nodes = block["nodes"][0].as_py()
    height = min((nodes - 1).bit_length(), BLOCK_LEVELS)
    root, witnesses = append_leaves(block["hash"].to_pylist(), height)
    roots = pa.array([root] + [None] * (len(block) - 1), pa.string())
    return block.append_column("witness", pa.array(witnesses, pa.list_(pa.string()))).append_column("block_root", roots)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with ``index``, their place by ``order`` within their ``tree``, and ``nodes``, its size.

    A range shuffle sorts all rows; only the counts of its partitions are then added up.
    """
    at = stored(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("_at", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_at", 33))
    runs = at.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    runs = written(runs.select("tree", "_part", (F.col("_first") - before).alias("_zero"), F.sum("_n").over(tree).alias("nodes")))
    return at.join(runs, ["tree", "_part"]).withColumn("index", F.col("_at") - F.col("_zero")).drop("_at", "_part", "_zero")


def with_witnesses(nodes: DataFrame) -> DataFrame:
    """Add ``witness`` and the tree's ``tree_root`` to nodes (tree, index, nodes, hash, ...)."""
    blocks = nodes.withColumn("block", F.shiftright("index", BLOCK_LEVELS))
    schema = StructType([*blocks.schema, StructField("witness", ArrayType(StringType())), StructField("block_root", StringType())])
    done = written(blocks.groupBy("tree", "block").applyInArrow(_append_block, schema))
    size = 1 << BLOCK_LEVELS
    roots = done.where("block_root is not null").select(
        "tree",
        F.col("block").alias("index"),
        F.floor((F.col("nodes") + (size - 1)) / size).alias("nodes"),
        F.col("block_root").alias("hash"),
    )
    if roots.where("nodes > 1").isEmpty():
        above = roots.select("tree", F.col("index").alias("block"), F.array().cast("array<string>").alias("_above"), F.col("hash").alias("tree_root"))
    else:
        above = with_witnesses(roots).select("tree", F.col("index").alias("block"), F.col("witness").alias("_above"), "tree_root")
    return (
        done.drop("block_root")
        .join(above, ["tree", "block"])
        .withColumn("witness", F.concat("witness", "_above"))
        .drop("block", "_above")
    )


def manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``witness``, ``subroot`` (of their group) and ``root`` (of all).

    Leaves go by ``key``, equal keys by leaf; null comes first among keys and groups, and
    is a value of its own.  Repeated rows are leaves of their own.  An empty table has no
    root and gives no rows.
    """
    row = F.struct(*rows.columns).alias("row")
    # Null sorts before every name, and names by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = written(
        rows.select(row, tree, F.col(key).alias("key"), F.col(leaf).alias("hash"), F.monotonically_increasing_id().alias("copy"))
    )
    below = written(with_witnesses(numbered(leaves, ["key", "hash", "copy"]).drop("key", "copy")))
    subroots = below.where("index = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("tree_root").alias("hash"))
    above = with_witnesses(numbered(subroots, ["name"])).select(
        F.col("name").alias("tree"), F.col("witness").alias("_above"), F.col("tree_root").alias("root")
    )
    return below.join(above, "tree").select(
        "row.*", F.concat("witness", "_above").alias("witness"), F.col("tree_root").alias("subroot"), "root"
    )


def fold(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` and its witness give; the manifest's own if nothing was changed."""

    def parent(node: Column, entry: Column) -> Column:
        sibling = F.substring(entry, 2, 64)
        return F.sha2(F.when(entry.startswith("L"), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(witness, leaf, parent)


def witness_hash(witness: Column) -> Column:
    """One SHA-256 over the siblings of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda entry: F.substring(entry, 2, 64)), ""), 256)

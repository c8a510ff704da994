"""Merkle manifests against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from canicule.llm import merkle


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and siblings per leaf, level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            siblings[leaf] += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], siblings


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 11, 31, 33])
def test_appended_witnesses(size):
    leaves = [digest(str(i)) for i in range(size)]
    root, witnesses = merkle.append_leaves(leaves, (size - 1).bit_length())
    expected, siblings = tree(leaves)
    assert root == expected
    assert [[entry[1:] for entry in w if entry] for w in witnesses] == siblings


def test_manifest_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)
    # Made-up rows: repeated ids and rows, missing ids, groups and texts, groups of 1 to 40 rows.
    rows = [(i, "é" if i % 3 else "en", f"text {i}") for i in range(60)]
    rows += [(5, "en", "twice")] * 2 + [(5, "en", None), (None, "en", ""), (1, None, "x"), (2, "", "y"), (3, "zz", "one")]
    docs = spark.createDataFrame(rows, "id long, tree string, hash string").repartition(5)
    leaves = docs.withColumn("leaf", merkle.row_hash(F.col("id"), F.col("hash")))
    found = merkle.manifest(leaves, "tree", "id").withColumn("siblings", merkle.witness_hash(F.col("witness")))
    got = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("witness"))).withColumn(
        "wrong", merkle.fold(F.sha2("leaf", 256), F.col("witness"))
    ).collect()

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: tree(groups[name]) for name in names}
    root, above = tree([built[name][0] for name in names])
    expected = sorted(
        (leaf_hash, built[name][0], digest(*siblings, *above[i]))
        for i, name in enumerate(names)
        for leaf_hash, siblings in zip(groups[name], built[name][1], strict=True)
    )
    assert sorted((r.leaf, r.subroot, r.siblings) for r in got) == expected
    assert {r.root for r in got} == {r.folded for r in got} == {root}
    assert root not in {r.wrong for r in got}
    assert sorted((r.id or 0, r.tree or "", r.hash or "") for r in got) == sorted((i or 0, g or "", t or "") for i, g, t in rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.manifest(empty, "lang", "id").count() == 0

"""Corpus operators against brute force, exact round trips and hand-worked rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canicule.llm import (
    chat,
    decontamination,
    fingerprints,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    token_counts,
)
from canicule.llm.fm_index import FmIndex
from canicule.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def words(rng: random.Random, n: int, size: int = 400) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def documents(spark, texts: list, schema: str = SCHEMA):
    """Documents from texts, or (id, text) pairs; ``row`` is an extra column with a name the
    operators use themselves."""
    rows = [(i, t) if not isinstance(t, tuple) else t for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", "x") for i, t in rows], schema)


ODD = [None, "", " ", "one", (7, "twice"), (7, "twice"), (None, "no id"), "long " * 30_000, "é" * 5_000]


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (10, 9), (9, 8), (8, 7), (3, 30), (5, 5)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long"))
    assert {r.node: r.component for r in found.collect()} == {1: 1, 2: 1, 3: 1, 30: 1, 7: 7, 8: 7, 9: 7, 10: 7}


def test_line_dedup_cuts_the_passage_and_nothing_else(spark):
    rng = random.Random(1)
    passage = "\n".join(" ".join(words(rng, 20)) for _ in range(3))
    own = [" ".join(words(rng, 30)) for _ in range(6)]
    docs = documents(
        spark, [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{own[3]}\n{passage}", passage, own[4], f"{own[0]}\n{own[5]}"]
    )
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert found[0].text == f"{own[0]}\n{passage}\n{own[1]}"
    assert found[1].text == f"{own[2]}\n{own[3]}" and found[1].removed_lines == 3
    assert found[2].text == ""
    assert found[3].text == own[4]
    assert found[4].text == f"{own[0]}\n{own[5]}"  # one shared line of 30 words is no passage


def test_line_dedup_cuts_the_short_last_lines_of_a_passage(spark):
    rng = random.Random(2)
    long, short, own, other = (" ".join(words(rng, n)) for n in (60, 30, 30, 30))
    docs = documents(spark, [f"{long}\n{short}", f"{long}\n{short}", f"{own}\n{long}\n{short}\n{own}", f"{short}\n{other}"])
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert found == {0: f"{long}\n{short}", 1: "", 2: f"{own}\n{own}", 3: f"{short}\n{other}"}


def test_line_chunks_cover_every_shared_run():
    rng = random.Random(3)
    for _ in range(200):
        run = [" ".join(words(rng, rng.choice([1, 5, 20, 45, 60]))) for _ in range(rng.randrange(1, 9))]
        chunks = list(line_dedup.line_chunks("\n".join(run), 50, 1))
        covered = {line for first, end, _ in chunks for line in range(first, end)}
        assert covered == (set(range(len(run))) if len(" ".join(run).split()) >= 50 else set())
        around = {digest for *_, digest in line_dedup.line_chunks("\n".join(["before it", *run, "after it"]), 50, 1)}
        assert {digest for *_, digest in chunks} <= around


def multiset(text: str) -> Counter:
    w = text.lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = words(rng, rng.choice([3, 12, 60, 300]))
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += ["", "", "spam " * 400, "spam " * 500, "spam " * 900]
    parent = list(range(len(texts)))
    sets = [multiset(t) for t in texts]
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total():
            a, b = sorted((parent[i], parent[j]))
            parent = [a if x == b else x for x in parent]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(parent))
    assert {r.doc_id: r.class_size for r in found} == {i: parent.count(c) for i, c in enumerate(parent)}


def test_near_duplicates_compare_few_pairs_in_a_large_group(spark, monkeypatch):
    """Copies edited apart from one text: comparisons grow with the group, not with its square."""
    compared = []
    check = near_duplicates.similar

    def counting(pairs, items, threshold):
        compared.append(pairs.count())
        return check(pairs, items, threshold)

    monkeypatch.setattr(near_duplicates, "similar", counting)
    totals = []
    for size in (150, 300):
        rng = random.Random(3)
        base, texts = words(rng, 150, 5_000), []
        for _ in range(size):
            copy = list(base)
            for at in rng.sample(range(150), rng.choice([1, 2, 3, 4, 5])):
                copy[at] = f"new{rng.random()}"
            texts.append(" ".join(copy))
        compared.clear()
        near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
        totals.append(sum(compared))
    assert totals[1] < 3 * totals[0]
    assert totals[1] < 300 * 299 / 2 / 4


def test_texts_without_candidates_are_not_shuffled(spark, monkeypatch, capsys):
    """Shingles are made for the texts that share a band with another one, and for hardly any more."""
    made = []
    make = near_duplicates.multisets

    def watched(texts):
        capsys.readouterr()
        texts.explain()
        made.append((texts.count(), capsys.readouterr().out))
        return make(texts)

    monkeypatch.setattr(near_duplicates, "multisets", watched)
    monkeypatch.setattr(near_duplicates, "FILTER_WORDS", 1 << 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with more texts than fit a broadcast
    try:
        rng = random.Random(9)
        texts = [" ".join(words(rng, 80, 5_000)) for _ in range(300)]
        copies = [text + " more" for text in texts[:20]]
        found = near_duplicates.near_duplicate_groups(documents(spark, texts + copies)).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.doc_id: r.class_id for r in found} == {i: i if i < 300 else i - 300 for i in range(320)}
    [(count, plan)] = made
    assert 40 <= count <= 50
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_copies_are_dropped_by_id_and_text(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(3, text), (5, text + " more"), (5, "an unrelated text under the same id"), (None, text), (None, "alone"), (3, text)]
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "alone"), (3, text), (5, rows[2][1])]


def test_connected_components_equal_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(200)] + [(i, i + 1) for i in range(500, 560)] + [(7, 7)]
    parent = {x: x for edge in edges if edge[0] != edge[1] for x in edge}
    for a, b in edges:
        if a != b:
            low, high = sorted((parent[a], parent[b]))
            parent = {x: low if c == high else c for x, c in parent.items()}
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert sorted(map(tuple, found)) == sorted(parent.items())
    assert connected_components(spark.createDataFrame([], "u long, v long")).isEmpty()


def test_signature_agreement_is_weighted_jaccard():
    a, b = "x y z u v " * 40 + "a b c d e", "x y z u v " * 20 + "a b c d e"
    owner, value, count = near_duplicates.shingles(pa.array([a, b]))
    signatures = near_duplicates.bag_minhash(owner, value, count, 2, 4000)
    expected = (multiset(a) & multiset(b)).total() / (multiset(a) | multiset(b)).total()
    assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.04


def test_fm_index_finds_every_occurrence():
    rng = np.random.RandomState(2)
    text = rng.randint(0, 4, 500)
    index = FmIndex(text, 4)
    patterns = rng.randint(0, 4, (60, 4))
    lengths = rng.randint(1, 5, 60)
    first, end = index.search(patterns, lengths)
    for pattern, length, a, b in zip(patterns, lengths, first, end, strict=True):
        expected = [i for i in range(len(text) - length + 1) if (text[i : i + length] == pattern[:length]).all()]
        assert sorted(index.locate(np.arange(a, b))) == expected


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(3)
    items = [words(rng, n, 30) for n in (25, 12, 4, 10)] + [[]]
    texts = [None, "", "W1, w2"]
    for k in range(40):
        item = items[k % 4]
        start = rng.randrange(len(item))
        texts.append("; ".join([*words(rng, 30, 30), *item[start : start + 14], *words(rng, 9, 30)]).upper())
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents(spark, texts), benchmark)
    for r in found.select("row.text", "hits").collect():
        w = re.findall(r"[a-z0-9]+", (r.text or "").lower())
        hit, names = set(), set()
        for i, item in enumerate(items):
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
            for at in range(len(w)):
                if tuple(w[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names.add(str(i))
        assert r.hits.n_words == len(w)
        assert {k for a, b in zip(r.hits.starts, r.hits.ends, strict=True) for k in range(a, b)} == hit
        assert r.hits["items"] == sorted(names)
    cleaned = decontamination.remove_benchmark_passages(documents(spark, ["Keep this. " + " ".join(items[0]) + " And that."]), benchmark)
    assert cleaned.first().text == "Keep this.  And that."


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    docs = documents(spark, [*(" ".join(words(rng, rng.randrange(1, 400))) for _ in range(300)), None, ""])
    rows = mixing.mixed_sizes(docs, block_words=64).collect()
    assert len(rows) == 302
    per_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        per_source.setdefault((r.source_size, r.target), []).append(r.taken)
    total = sum(size for size, _ in per_source)
    assert sum(target for _, target in per_source) == pytest.approx(1.5 * total)
    for (size, target), taken in per_source.items():
        assert target <= 2 * size + 1e-6
        assert sum(taken) == pytest.approx(target, rel=0.02)
    texts = mixing.mixed_texts(docs, block_words=64)
    assert texts.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == sum(r.taken for r in rows)


def test_mix_keeps_white_space(spark):
    texts = ["  def f(x):\n\treturn x\n\n", "one\r\n\r\n  two ", "\n" + "a  b\n" * 32]
    mix = mixing.mixed_texts(documents(spark, texts), weights=(1.0,), budget=1.0, cap=1.0, block_words=16).collect()
    for i, text in enumerate(texts):
        assert "".join(r.text for r in sorted(mix, key=lambda r: r.first_word) if r.doc_id == i) == text


def test_mix_loses_no_row(spark):
    # Rows that share an id, have none, or are the same throughout; texts of several stretches.
    texts = [(1, "one two"), (1, "three"), (None, "four  five "), (None, "six"), (2, "twin twin"), (2, "twin twin"), (3, " " + "long \n" * 1_000)]
    mix = mixing.mixed_texts(documents(spark, texts, SCHEMA), weights=(1.0,), budget=1.0, cap=1.0, block_words=100)
    assert Counter(" ".join(r.text for r in mix.collect()).split()) == Counter(" ".join(t for _, t in texts).split())
    assert "".join(r.text for r in mix.where("doc_id = 3").orderBy("first_word").collect()) == texts[-1][1]


def test_slots_are_neither_broadcast_nor_made_in_one_task(spark):
    docs = documents(spark, ["some words here"] * 5)
    streams = mixing.source_streams(docs, id_col="doc_id", text_col="text", source_col="source")
    plan = mixing.mix_plan(streams, mixing.source_targets(streams))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan)[0] == "SortMergeJoin" and "REPARTITION_BY_NUM" in plan


def test_targets_reshare_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 450 words: a stops at 20; b, c and the null source share 430 by 2, 1 and 5; the last stops at 180.
    assert found == pytest.approx({"a": 20, "b": 250 * 2 / 3, "c": 250 / 3, None: 180})


def test_permutation_is_one(spark):
    for count in (1, 2, 3, 7, 100, 1000):
        column = mixing.permuted(F.col("id"), F.lit(count).cast("long"), 5)
        assert sorted(r[0] for r in spark.range(count).select(column).collect()) == list(range(count))


PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PIECES), reason="no tokenizer files")


@needs_vocabulary
def test_token_counts_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rng = random.Random(8)
    texts = ["", None, " ", "  ", "a", " a", "a ", "a  b", "a\n\nb", "\n", "</s> <s>x", "▁a ▁ b", "x\ty  ", "ünï 漢字 🙂", "a" * 3000]
    texts += ["".join(rng.choice(["ab", "c", " ", " ", "\n", "é", ".", "</s>"]) for _ in range(60)) for _ in range(100)]
    found = token_counts.count_tokens(documents(spark, texts), PIECES).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_chat_round_trip(spark):
    tricky = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "<\\|end|>", "[\\/INST] <\\\\/s>", "", "a\nb"]
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(tricky)]
    turns += [(2, 0, "assistant", "first"), (2, 1, "user", "left open"), (3, 0, "user", None), (None, 0, None, "x")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert [found[k].n_turns for k in (1, 2, 3, None)] == [6, 2, 1, 1]
    for key, rows in itertools.groupby(turns, key=lambda t: t[0]):
        rows = [(role or "", text or "") for _, _, role, text in rows]
        loss = "".join(text for role, text in rows if role == "assistant")
        assert found[key].loss_chars == len(loss)
        assert found[key].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert found[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in rows).encode()).hexdigest()
    assert formatted.where("conv_id = 1").count() == 3


def test_fingerprints(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, 120, 3000)) for _ in range(60)]
    docs = documents(spark, [*texts, texts[0], *ODD])
    rows = fingerprints.edit_resistance(docs).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r for r in rows}
    assert found[0].fingerprint == found[60].fingerprint
    edited = texts[5][: len(texts[5]) - len(texts[5]) // 2] + texts[4][: len(texts[5]) // 2]
    assert found[5].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    short = fingerprints.edit_resistance(documents(spark, ["This.", "Re.", "this", "", " "])).collect()
    prints = {r.doc_id: r.fingerprint for r in short}
    assert prints[0] == prints[2] != prints[1] and prints[3] == prints[4] not in (prints[0], prints[1])
    ordinary = [found[i] for i in range(1, 60)]
    assert sum(r.near_edited for r in ordinary) > 3 * sum(r.near_next for r in ordinary)


def test_fingerprints_hash_a_text_once_not_once_a_term(spark, capsys):
    texts = spark.createDataFrame([(1, "one two three")], "id long, text string")
    fingerprints.subset_hashes(texts, spark.range(5).select(F.col("id").alias("term")), ["id"]).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("explode(") < plan.index("aggregate(")  # the plan is printed from its last step to its first


def test_lattice_sums_all_segmentations():
    pieces = [b" a", b"ab", b"abc", b"bc", b" ab"]
    weights = np.arange(1.0, 256 + len(pieces) + 2)
    lattice = language_model.Lattice(pieces, weights)
    cost = {bytes([i]): lattice.log_p[i] for i in range(256)} | {p: lattice.log_p[256 + i] for i, p in enumerate(pieces)}

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(np.exp(cost[word[:k]]) * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in cost)

    words_ = [b" abc", b" a", b" abcabcab", b" zz"]
    assert lattice.log_probabilities(words_) == pytest.approx([np.log(total(w)) + lattice.log_p[-1] for w in words_])
    used = lattice.expected_counts([b" abc"], np.array([3.0]))
    lengths = np.append(np.ones(256), [len(p) for p in pieces])
    assert (used[:-1] * lengths).sum() == pytest.approx(12) and used[-1] == 3


@needs_vocabulary
def test_language_model_counts(spark):
    docs = documents(spark, ["The cat sat", "the dog", "a bird", None, "", "x" * 3000])
    training = docs.where("doc_id < 2")
    found = {r.doc_id: r for r in language_model.score_documents(docs, training, PIECES).collect()}
    assert [found[i].n_tokens for i in range(6)] == [4, 3, 3, 1, 1, 2]
    assert [found[i].n_known for i in range(6)] == [4, 3, 1, 1, 1, 1]
    assert found[0].train_tokens == 7
    # Of 7 tokens and 5 distinct ones: "the" and the end occur twice, "cat" and "sat" once.
    assert found[0].base_score == pytest.approx(np.log10([3 / 13, 2 / 13, 2 / 13, 3 / 13]).sum())
    assert all(r.score < 0 for r in found.values())


def test_quality_on_held_out_documents(spark):
    rng = random.Random(9)
    good = [" ".join(words(rng, 80)) for _ in range(150)]
    bad = ["%%% ".join(words(rng, 40)) + " BUY!!" for _ in range(150)]
    docs = documents(spark, [t for pair in zip(good, bad, strict=True) for t in pair] + [None, ""])
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    model = quality.fit_quality_model(docs, labels.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).select("row.doc_id", "score").collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300))
    empty = quality.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, empty).select("score").collect()} == {0.5}


def test_word_vectors_come_from_all_documents(spark):
    rng = random.Random(10)
    texts = [" ".join(words(rng, 40)) for _ in range(30)] + [None, "", "alone"]
    docs = documents(spark, texts)
    index = quality.index_vectors()
    bucket = {w: quality._buckets(quality.split_words(pa.array([w]), quality.ALPHANUMERIC))[0] for t in texts if t for w in t.split()}
    expected = np.zeros_like(index)
    for text in filter(None, texts):
        w = [bucket[x] for x in text.split()]
        for i, j in itertools.permutations(range(len(w)), 2):
            if abs(i - j) <= quality.NEIGHBOURS:
                expected[w[i]] += index[w[j]]
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1e-6)
    labels = docs.where("doc_id < 4").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    for parts in (1, 5):
        assert quality.fit_quality_model(docs.repartition(parts), labels).word_vectors == pytest.approx(expected, abs=1e-6)


def test_odd_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "one"), (2, None)], "item_id long, text string")
    for docs in (documents(spark, ODD), documents(spark, ODD).limit(0)):
        n = docs.count()
        assert line_dedup.remove_repeated_passages(docs).count() == n
        assert near_duplicates.near_duplicate_groups(docs).count() == n
        assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
        assert decontamination.remove_benchmark_passages(docs, benchmark).count() == n
        assert mixing.mixed_sizes(docs).count() == n
        assert mixing.mixed_texts(docs).count() >= 0
        assert fingerprints.edit_resistance(docs).count() == n


@needs_vocabulary
def test_counts_of_texts_with_the_encoders_own_space():
    import sentencepiece

    with open(PIECES, "rb") as file:
        model = file.read()
    texts = ["a▁ ", "▁", " ▁▁ b", "x ▁ y▁", "plain text", ""]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert token_counts.piece_counter(model)(pa.array(texts)).tolist() == [len(ids) for ids in library.encode(texts)]

"""The corpus pipeline accounts for every row: what each stage drops or cuts, and nothing else.

All texts here are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(4)

    def prose(n: int) -> list[str]:
        return [f"w{rng.randrange(3_000)}" for _ in range(n)]

    good = {i: " ".join(prose(80)) for i in range(120)}
    bad = {i: " BUY!!! %%% ".join(f"w{rng.randrange(9)}" for _ in range(40)) for i in range(200, 320)}
    original = good[7].split()
    near = " ".join([*original[:40], "edited", *original[41:]])
    passage = " ".join(prose(14))
    tainted = " ".join([*prose(40), passage, *prose(40)])
    rows = [*good.items(), *bad.items(), (500, near), (501, tainted), (None, " ".join(prose(80))), (9, " ".join(prose(80)))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame([(i, int(i < 200)) for i in [*good, *bad]], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        folder = f"{tmp_path}/{name.replace(' ', '_')}"
        stage(spark, docs, str(tmp_path)).write.parquet(folder)
        docs = spark.read.parquet(folder)
        kept[name] = sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in docs.collect())

    wanted = sorted((-1 if i is None else i, t) for i, t in rows if i not in bad)
    assert kept["quality classifier"] == wanted
    assert kept["line dedup"] == wanted
    wanted.remove((500, near))
    assert kept["near-duplicate removal"] == wanted
    clean = kept["benchmark decontamination"]
    assert [i for i, _ in clean] == [i for i, _ in wanted]
    assert [pair for pair in clean if pair[0] != 501] == [pair for pair in wanted if pair[0] != 501]
    assert not set(passage.split()) & set(dict(clean)[501].split()) - set(tainted.replace(passage, "").split())
    known = {word for _, text in clean for word in text.split()}
    mixed = [word for _, text in kept["source mixing"] for word in text.split()]
    assert set(mixed) <= known and len(mixed) >= sum(len(text.split()) for _, text in clean)

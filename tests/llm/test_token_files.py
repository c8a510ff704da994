"""Token files: exact round trips, against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from canicule.llm import token_files
from canicule.llm.token_files import Frequencies, decode_block, encode_block

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("size", [1, 255, 257, 40_000, 300_000])
@pytest.mark.parametrize("symbols", [1, 3, 5_000])
def test_blocks_decode_to_what_was_encoded(size, symbols):
    rng = np.random.default_rng(size + symbols)
    ids = (np.minimum(rng.geometric(0.01, size), symbols) * 7).astype(np.uint32)
    found, counts = np.unique(ids, return_counts=True)
    table = Frequencies.of_counts(found, counts)
    words, states, places = encode_block(ids, table)
    assert (decode_block(size, words, states, places, table) == ids).all()
    if size > 100_000:
        entropy = -(counts / size * np.log2(counts / size)).sum() * size / 8
        assert len(words) < 1.02 * entropy + 10_000


def test_files_hold_every_text(spark, scratch, monkeypatch):
    import tokenizers

    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    rng = random.Random(1)
    # Made-up texts with control strings, combining marks, odd spaces and apostrophes.
    pieces = ["It's", "WE'LL", "á", "́b", "<|endoftext|>", "<|ENDOFTEXT|>", "\x01", "a\x01", "x<|startoftext|>y", " ", "\t", "\n\n", "'s", "10.5%", "中文", "ΟΔΟΣ", " ", "  ", "naïve", "🎈"]
    texts = [None, "", " ", "\n", "word " * 3_000, "́ ́"]
    texts += [rng.choice([" ", "", "\n"]).join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(80)]
    rows = [(i * 3 % 41 if i % 20 else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    token_files.write_token_files(docs, scratch, VOCABULARY, 1)
    got = sorted(token_files.read_token_files(spark, scratch).collect(), key=lambda r: r.start)

    tokenizer = tokenizers.Tokenizer.from_file(VOCABULARY)
    expected = {}
    for name, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.setdefault(name, []).append(ids)
    start = 0
    found: dict = {}
    for row in got:
        assert row.start == start
        start += row.n_tokens
        found.setdefault(row.id, []).append(np.frombuffer(row.ids, np.uint32).tolist())
    assert list(found) == sorted(expected, key=lambda name: (name is not None, name))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_words_are_put_together_where_the_file_parts_letters_from_signs():
    import pyarrow as pa
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(VOCABULARY)
    assert token_files.parts_letters(tokenizer)
    rng = random.Random(2)
    # Made-up words with signs after them.
    words = ["".join(rng.choices("abehnstz", k=rng.randint(1, 12))) for _ in range(300)]
    text = " ".join(word + "".join(rng.choices(token_files.SIGNS, k=rng.randint(0, 3))) for word in words)
    with open(VOCABULARY, encoding="utf-8") as file:
        encode = token_files.word_encoder(file.read(), 1, np.dtype(np.uint16))
    ids, sizes = encode(pa.array([text, ""]))
    whole = tokenizer.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*whole, 1, 1] and sizes.tolist() == [len(whole) + 1, 1]
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    assert not token_files.parts_letters(tokenizer)


def test_a_damaged_block_fails_the_read(spark, scratch):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/a", VOCABULARY, 1)
    assert zlib.crc32(token_files.read_token_files(spark, f"{scratch}/a").first().ids) > 0
    blocks = spark.read.parquet(f"{scratch}/a/blocks").selectExpr("* except (checksum)", "checksum + 1 as checksum").collect()
    spark.createDataFrame(blocks, spark.read.parquet(f"{scratch}/a/blocks").schema).write.mode("overwrite").parquet(f"{scratch}/a/blocks")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_token_files(spark, f"{scratch}/a").collect()


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(empty, scratch, VOCABULARY, 1)
    assert token_files.read_token_files(spark, scratch).count() == 0

"""Token ids of a corpus in compressed binary files, by asymmetric numeral systems.

A folder holds three Parquet tables, so any storage that Spark reaches will do:

* ``frequencies`` - how often each id is coded, in parts of ``2 ** scale``; shared by all blocks
* ``blocks`` - the coded ids of consecutive whole documents, in the documents' order
* ``parts`` - the number of ids before each part, a part being what one task wrote

A block is coded by itself.  Its ids are dealt to ``LANES`` coder states in turns, which
numpy advances together.  Every ``CHECKPOINT`` steps the states and the place in the block
are kept, so a reader decodes all the stretches between checkpoints at once.  A CRC-32
of the ids guards each block.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm.text import WHITE_SPACE, byte_table, map_texts, slices, split_words
from canicule.sources.storage import work_dir, write_parquet, written

LANES = 1024
CHECKPOINT = 64
# A block closes with the document that brings it to so many ids.
BLOCK_IDS = 1 << 18

U64 = np.uint64
LOW = U64(1 << 31)  # coder states lie between this and 2 ** 63
WORD = U64(32)

# White space only parts words here: it never reaches a token.
SPACED = byte_table(WHITE_SPACE, lower=False)
LOWER_CASED = byte_table(WHITE_SPACE)
# Words whose ids a task remembers.
KNOWN_WORDS = 500_000
# Distinct words that one call encodes, and what stands between them there.
CALL_WORDS = 10_000
BETWEEN = "\x01"
# Signs that may follow a word; an apostrophe can begin a token with letters.
SIGNS = string.punctuation.replace("'", "")
LETTERS_AND_SIGNS = re.compile(f"([a-z]+)([{re.escape(SIGNS)}]*)")


def id_type(definition: str, end_id: int) -> np.dtype:
    """The smallest unsigned type for a vocabulary's ids: two bytes where they fit, else four."""
    import tokenizers

    return np.dtype(np.uint16 if max(tokenizers.Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32)


def parts_letters(tokenizer) -> bool:
    """Whether a run of letters a-z goes to the model whole and apart from signs after it."""
    letters = string.ascii_lowercase
    if tokenizer.pre_tokenizer is None:
        return False

    def pieces(text: str) -> list[str]:
        plain = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    return pieces(letters) == [letters] and all(pieces(letters + sign) == [letters, sign] for sign in SIGNS)


def word_encoder(definition: str, end_id: int, kind: np.dtype) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """All ids of some texts, each text's followed by ``end_id``, and how many each has.

    For ``tokenizers`` files that lower-case texts and drop white space, where a text's ids
    are those of its words in turn.  Each distinct word is encoded once, many in one string
    with a control character between them that is a token of its own.  Where the file parts
    letters from signs, most words are put together from their letters, which the model alone
    encodes, and the signs after them.
    """
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    (between,) = tokenizer.encode(BETWEEN, add_special_tokens=False).ids
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    # Special tokens are found before lower-casing, so texts that may hold one keep their case.
    sign = os.path.commonprefix(special)
    known: dict[str, bytes] = {}
    model, parted = tokenizer.model, parts_letters(tokenizer)

    def ids_of(text: str) -> np.ndarray:
        (found,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, kind)

    def put_together(word: str) -> bool:
        """Learn a word of letters and signs from its two parts; False for any other word."""
        found = LETTERS_AND_SIGNS.fullmatch(word)
        if not found:
            return False
        letters, signs = found.groups()
        if letters not in known:
            known[letters] = array(kind.char, [token.id for token in model.tokenize(letters)]).tobytes()
        if signs:
            if signs not in known:
                known[signs] = ids_of(signs).tobytes()
            known[word] = known[letters] + known[signs]
        return True

    def learn(words: list[str]) -> None:
        ids = ids_of(f" {BETWEEN} ".join(words))
        ends = np.append(np.flatnonzero(ids == between), len(ids))
        if len(ends) == len(words):
            starts = np.append(0, ends[:-1] + 1)
            raw = ids.tobytes()
            places = zip((starts * kind.itemsize).tolist(), (ends * kind.itemsize).tolist(), strict=True)
            known.update(zip(words, (raw[i:j] for i, j in places), strict=True))
        else:  # a word holds the character between them
            known.update((word, ids_of(word).tobytes()) for word in words)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cased = not special or pc.any(pc.match_substring(texts, sign)).as_py()
        words = split_words(texts, SPACED if cased else LOWER_CASED)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [word for word in vocabulary if word not in known and not (parted and put_together(word))]
        for i in range(0, len(new), CALL_WORDS):
            learn(new[i : i + CALL_WORDS])
        found = [known[word] for word in vocabulary] + [np.array(end_id, kind).tobytes()]
        ids, sizes = np.frombuffer(b"".join(found), kind), np.array([len(raw) for raw in found]) // kind.itemsize
        codes = np.insert(words.codes, words.starts[1:], len(vocabulary))
        count = sizes[codes]
        ends = np.cumsum(count)
        first = (np.cumsum(sizes) - sizes)[codes]
        flat = ids[np.repeat(first - (ends - count), count) + np.arange(count.sum())]
        text_ends = ends[words.starts[1:] + np.arange(len(texts))]
        return flat, np.diff(text_ends, prepend=0)

    return encode


@dataclass
class Frequencies:
    """The shared table: ``ids``, ascending, with their shares of ``2 ** scale``."""

    ids: np.ndarray
    share: np.ndarray
    scale: int

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Frequencies:
        """Shares in proportion to the counts, at least one each."""
        scale = max(16, int(len(ids)).bit_length() + 2)
        spare = (1 << scale) - len(ids)
        share = 1 + np.floor(counts / counts.sum() * spare).astype(np.int64)
        share[np.argmax(share)] += (1 << scale) - share.sum()
        return cls(ids, share.astype(U64), scale)

    @cached_property
    def before(self) -> np.ndarray:
        return np.cumsum(self.share) - self.share

    @cached_property
    def symbol_of_id(self) -> np.ndarray:
        places = np.zeros(int(self.ids[-1]) + 1, np.int64)
        places[self.ids] = np.arange(len(self.ids))
        return places

    @cached_property
    def symbol_at(self) -> np.ndarray:
        """The symbol at each of the ``2 ** scale`` places."""
        return np.repeat(np.arange(len(self.ids)), self.share.astype(np.int64))


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[bytes, bytes, np.ndarray]:
    """The coded words of a block, and the states and word places at its checkpoints."""
    steps = -(-len(ids) // LANES)
    symbols = np.full(steps * LANES, np.argmax(table.share))
    symbols[: len(ids)] = table.symbol_of_id[ids]
    share = table.share[symbols].reshape(steps, LANES)
    before = table.before[symbols].reshape(steps, LANES)
    full = share << U64(63 - table.scale)
    scale = U64(table.scale)
    x = np.full(LANES, LOW)
    words, states = [], []
    for step in range(steps - 1, -1, -1):
        out = x >= full[step]
        words.append(x[out].astype(np.uint32))
        x = np.where(out, x >> WORD, x)
        whole = x // share[step]
        x = (whole << scale) + (x - whole * share[step]) + before[step]
        if step % CHECKPOINT == 0:
            states.append(x)
    sizes = np.array([len(w) for w in words[::-1]])
    places = (np.cumsum(sizes) - sizes)[::CHECKPOINT]
    return np.concatenate(words[::-1]).tobytes(), np.concatenate(states[::-1]).tobytes(), places


def decode_block(n_ids: int, words: bytes, states: bytes, places: np.ndarray, table: Frequencies) -> np.ndarray:
    """The ids of a block, all stretches between checkpoints decoded side by side."""
    steps = -(-n_ids // LANES)
    coded = np.append(np.frombuffer(words, np.uint32), np.uint32(0)).astype(U64)
    x = np.frombuffer(states, U64).reshape(-1, LANES).copy()
    before, scale = table.before, U64(table.scale)
    mask = U64((1 << table.scale) - 1)
    place = np.array(places, np.int64)
    out = np.empty((len(x), CHECKPOINT, LANES), np.int64)
    for step in range(min(steps, CHECKPOINT)):
        # The last stretch may be shorter than the others.
        on = len(x) - ((len(x) - 1) * CHECKPOINT + step >= steps)
        slot = x[:on] & mask
        symbol = table.symbol_at[slot.astype(np.int64)]
        out[:on, step] = symbol
        now = table.share[symbol] * (x[:on] >> scale) + slot - before[symbol]
        short = now < LOW
        at = place[:on, None] + np.cumsum(short, axis=1) - 1
        x[:on] = np.where(short, (now << WORD) | coded[np.where(short, at, -1)], now)
        place[:on] += short.sum(axis=1)
    return table.ids[out.reshape(-1, LANES)[:steps].ravel()[:n_ids]].astype(np.uint32)


def _binary(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of a flat array as an Arrow column of their bytes."""
    ends = np.append(0, np.cumsum(sizes)) * flat.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])


def encode_texts(
    docs: DataFrame, definition: str, end_id: int, kind: np.dtype, id_col: str, text_col: str
) -> DataFrame:
    """``(id, ids)`` of every row: its token ids as integers of type ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition, end_id, kind)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["id"], _binary(*encode(pc.fill_null(part["text"], "")))], ["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_texts(source, run, f"id {source.schema['id'].dataType.simpleString()}, ids binary")


def count_ids(coded: DataFrame, kind: np.dtype) -> Frequencies | None:
    """How often each id occurs in all of ``coded``; at most one row per id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind))
            total, counts = sorted((total, counts), key=len, reverse=True)
            total[: len(counts)] += counts
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    counts = coded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    return Frequencies.of_counts(counts["id"].to_numpy(), counts["n"].to_numpy()) if len(counts) else None


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write its ids, then ``end_id``, to ``folder`` in ascending id order.

    A null text counts as empty; rows without an id come first; rows that share an id stand
    side by side, ordered by their ids' hash.  ``vocabulary`` is a ``tokenizers`` ``.json``
    file that lower-cases texts and drops white space.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    kind = id_type(definition, end_id)
    coded = written(
        encode_texts(docs, definition, end_id, kind, id_col, text_col).withColumn("copy", F.monotonically_increasing_id())
    )
    table = count_ids(coded, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        names, documents, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(documents), kind).astype(np.uint32)
            words, states, places = encode_block(ids, table)
            row = [part, start, names, [len(d) // kind.itemsize for d in documents], len(ids), words, states, places, zlib.crc32(ids)]
            return pa.RecordBatch.from_arrays([pa.array([value], f.type) for value, f in zip(row, arrow, strict=True)], schema=arrow)

        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema([
                ("part", pa.int32()), ("start", pa.int64()), ("names", pa.list_(batch.schema.field("id").type)),
                ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("words", pa.binary()), ("states", pa.binary()),
                ("places", pa.list_(pa.int64())), ("checksum", pa.int64()),
            ])
            for name, ids in zip(batch["id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                names.append(name)
                documents.append(ids)
                held += len(ids) // kind.itemsize
                if held >= BLOCK_IDS:
                    yield block()
                    start += held
                    names, documents, held = [], [], 0
        if documents:
            yield block()

    order = ["id", F.xxhash64("ids"), "copy"]
    blocks = coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run,
        f"part int, start long, names array<{coded.schema['id'].dataType.simpleString()}>, sizes array<long>, n_ids long, words binary, states binary, "
        "places array<long>, checksum long",
    )
    stored_blocks = write_parquet(blocks, f"{folder}/blocks", schema=blocks.schema)
    sizes = stored_blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").toPandas()
    sizes["before"] = sizes["n"].cumsum() - sizes["n"]
    spark.createDataFrame(
        list(zip(sizes["part"].tolist(), sizes["before"].tolist(), strict=True)), "part int, before long"
    ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/parts")
    shares = [] if table is None else list(zip(table.ids.tolist(), table.share.tolist(), strict=True))
    spark.createDataFrame(shares, "id long, share long").coalesce(1).write.mode("overwrite").parquet(f"{folder}/frequencies")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, as little-endian unsigned 32-bit integers.

    A block whose ids do not match its checksum fails the read.
    """
    shares = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toPandas()
    total = int(shares["share"].sum())
    table = Frequencies(shares["id"].to_numpy(), shares["share"].to_numpy(U64), total.bit_length() - 1)
    blocks = spark.read.parquet(f"{folder}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                places = row["places"].values.to_numpy()
                ids = decode_block(row["n_ids"].as_py(), row["words"].as_py(), row["states"].as_py(), places, table)
                if zlib.crc32(ids) != row["checksum"].as_py():
                    raise ValueError(f"damaged block at {row['part'].as_py()}:{row['start'].as_py()}")
                sizes = row["sizes"].values.to_numpy()
                starts = row["start"].as_py() + np.cumsum(sizes) - sizes
                part = pa.array(np.full(len(sizes), row["part"].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part, row["names"].values, pa.array(starts), pa.array(sizes), _binary(ids, sizes)],
                    ["part", "id", "start", "n_tokens", "ids"],
                )

    kind = blocks.schema["names"].dataType.elementType.simpleString()
    found = blocks.mapInArrow(run, f"part int, id {kind}, start long, n_tokens long, ids binary")
    return found.join(spark.read.parquet(f"{folder}/parts"), "part").select(
        "id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def new_folder(spark: SparkSession) -> str:
    """A folder of its own for one set of token files, in the session's shared folder."""
    return work_dir(spark, "token_files", uuid.uuid4().hex)

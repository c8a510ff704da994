"""Count the tokens of whole texts for a tokenizer's vocabulary file.

The tokenizer runs inside Arrow functions and only lengths leave them.  Texts are taken in
batches of about equal bytes.  SentencePiece texts are split before every run of spaces:
no piece holds a space after another character, so no merge can cross such a place and
the counts of the parts add up.  Each distinct part is then encoded once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.llm.text import slices

PART = re.compile(r" *[^ ]+| +$")


def piece_counter(model: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Tokens per text for a SentencePiece model, without begin or end tokens."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    splits = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def lengths(parts: list[str]) -> np.ndarray:
        return np.array([len(ids) for ids in processor.encode(parts, num_threads=1)], np.int64)

    def spaced(text: str) -> int:
        """A text with double, leading or trailing spaces; the encoder itself puts one in front."""
        parts = PART.findall(" " + text)
        bare = sum(part == " " for part in parts)  # a last single space is a token of its own
        return bare + int(lengths([part[1:] for part in parts if part != " "]).sum())

    def count(texts: pa.Array) -> np.ndarray:
        if not splits:
            return lengths(texts.to_pylist())
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        each = lengths(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        offsets = np.asarray(words.offsets).astype(np.int64)
        totals = np.diff(np.append(0, np.cumsum(each))[offsets - offsets[0]])
        for i in np.flatnonzero(pc.match_substring_regex(texts, "^ |  | $").to_numpy(zero_copy_only=False)):
            totals[i] = spaced(texts[int(i)].as_py())
        # The encoder writes a space as this character, so a text that holds it has no safe cuts.
        for i in np.flatnonzero(pc.match_substring(texts, "▁").to_numpy(zero_copy_only=False)):
            totals[i] = lengths([texts[int(i)].as_py()])[0]
        return totals

    return count


def json_counter(definition: str) -> Callable[[pa.Array], np.ndarray]:
    """Tokens per text for a ``tokenizers`` JSON file, without added special tokens."""
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: pa.Array) -> np.ndarray:
        return np.array([len(e) for e in tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)], np.int64)

    return count


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = 4096, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_bytes, n_tokens, over_limit)`` for every row; a null text counts as empty.

    ``vocabulary`` is the path of a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file.
    The session's machine reads it and sends it along with the tasks.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = json_counter(content.decode()) if vocabulary.endswith(".json") else piece_counter(content)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part["text"], "")
                n_bytes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], n_bytes, pa.array(counter(texts))], ["id", "n_bytes", "n_tokens"]
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )

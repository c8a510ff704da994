"""Turn conversations into training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are context, and
only the reply is trainable.  Turns are marked with control strings; a control string
inside a text is escaped with a backslash after its first character, which reading back
undoes exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What may follow the first character of a control string: ours, and those common in tokenizers.
CONTROL = r"(?=\||s>|/s>|INST\]|/INST\])"
ESCAPABLE = re.compile(r"([<\[]\\*)" + CONTROL)
ESCAPED = re.compile(r"([<\[]\\*)\\" + CONTROL)
FORMATTED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def examples(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int, int]]:
    """``(formatted text, loss start, loss end)`` per assistant turn of a conversation.

    Turns after the last reply, or of a conversation without one, end in an example without a
    trainable part, so that nothing is lost.
    """
    context, pending = "", False
    for role, text in turns:
        context += TURN + escape(role) + TEXT
        start = len(context)
        context += escape(text)
        end = len(context)
        context += END
        pending = role != "assistant"
        if not pending:
            yield context, start, end
    if pending:
        yield context, len(context), len(context)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted example."""
    return [(unescape(role), unescape(text)) for role, text in FORMATTED.findall(formatted)]


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, last, text, loss_start, loss_end)`` from ``turns(conv_id, turn, role, text)``.

    ``example`` counts from 0 within a conversation and ``last`` marks the one that holds all
    its turns; the loss span counts characters.  Turns are ordered by number, equal numbers
    by role and text; a null role or text is empty, and rows without a ``conv_id`` are one
    conversation.  One conversation is read by one task, which hands on its examples one by one:
    their total length grows with the square of the conversation's, by definition.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "example", "last", "text", "loss_start", "loss_end"]
        for batch in batches:
            key = batch["conv_id"].type
            for conversation in batch.to_pylist():
                rows = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
                count = sum(role == "assistant" for role, _ in rows) + (rows[-1][0] != "assistant")
                for i, (text, start, end) in enumerate(examples(rows)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conversation["conv_id"]], key), *map(pa.array, ([i], [i == count - 1], [text], [start], [end]))],
                        names,
                    )

    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(filled)).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(
        expand, f"conv_id {kind}, example long, last boolean, text string, loss_start long, loss_end long"
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation's examples say when read back.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) come from its last
    example, ``loss_chars`` and ``loss_sha256`` from the trainable parts of all, unescaped and
    in order, ``formatted_chars`` from the length of all examples.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse(row["text"]) if row["last"] else []
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                loss = unescape(row["text"][row["loss_start"] : row["loss_end"]])
                rows.append((row["example"], len(turns), digest.hexdigest() if row["last"] else None, loss, len(row["text"])))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["conv_id", "example", "n_turns", "turns_sha256", "loss", "chars"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    parts = formatted.mapInArrow(
        read, f"conv_id {kind}, example long, n_turns long, turns_sha256 string, loss string, chars long"
    )
    loss = F.array_join(F.sort_array(F.collect_list(F.struct("example", "loss")))["loss"], "")
    return (
        parts.groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            loss.alias("loss"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )

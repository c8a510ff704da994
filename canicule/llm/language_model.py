"""Document log-probabilities under a model of words and their subwords.

A word is written either whole, with the probability that its language's training texts
give it, or in pieces of an existing subword vocabulary.  Many sequences of pieces spell
the same word; a forward recursion in log space over the word's lattice sums them all.
The pieces' probabilities start from the vocabulary's own scores and are fitted to every
distinct word of the training corpus by expectation steps.  Every single byte is a piece
too, so each text has a probability, and those of all texts sum to one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canicule.llm.text import SPACED, hash_strings, slices, split_words
from canicule.sources.storage import stored

FITTING_STEPS = 2
# Words per lattice calculation.
WORDS_AT_ONCE = 50_000
# A word is common if it makes up at least one in so many tokens: there are no more such words.
COMMON = 100_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
END = ""  # stands for the end of a text; no word is empty
# Taken off each word's count in a language, for the words that its training texts lack.
DISCOUNT = 0.75


class Lattice:
    """Pieces with their log-probabilities; piece 0 - 255 are the bytes, the last ends a word."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.lengths = np.array([len(p) for p in pieces])
        self.longest = int(self.lengths.max(initial=1))
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], 256 + order
        # Marks of all beginnings of pieces, so that most substrings are dropped early.
        starts = {p[:k] for p in pieces for k in range(2, len(p) + 1)}
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[np.array([self._key(p) for p in starts], np.uint64) >> np.uint64(42)] = True
        self.log_p = np.log(weights / weights.sum())

    @staticmethod
    def _key(piece: bytes) -> int:
        """Sum of (byte + 1) * BASE ** place, scrambled, modulo 2 ** 64."""
        total = sum((b + 1) * pow(int(BASE), i, 1 << 64) for i, b in enumerate(piece))
        return total * int(BASE) % (1 << 64)

    def arcs(self, text: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Per length, up to the longest found, the piece that starts at each byte and has that
        length, or -1.  ``ends`` has the end of the word each byte belongs to."""
        size = len(text)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.append(np.uint64(1), np.full(size, BASE)))
            inverses = np.cumprod(np.append(np.uint64(1), np.full(size, INVERSE)))
            sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[:-1]))
            found, at = [text.astype(np.int64)], np.arange(size)
            for length in range(2, self.longest + 1):
                at = at[at + length <= ends[at]]
                key = (sums[at + length] - sums[at]) * inverses[at] * BASE
                begun = self.maybe[key >> np.uint64(42)]
                at, key = at[begun], key[begun]
                if not len(at):
                    break
                piece = np.full(size, -1)
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                same = self.keys[place] == key
                piece[at[same]] = self.ids[place[same]]
                found.append(piece)
        return found

    def _forward(self, words: list[bytes]):
        """Words sorted by length, long first, with the log-probability of every prefix."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        text = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
        starts = np.cumsum(sizes) - sizes
        arcs = self.arcs(text, np.repeat(starts + sizes, sizes))
        # Prefixes have one place more than bytes per word.
        places = starts + np.arange(len(words))
        prefix = np.full(len(text) + len(words), -np.inf)
        prefix[places] = 0
        for end in range(1, int(sizes.max(initial=0)) + 1):
            live = int(np.searchsorted(-sizes, -end, side="right"))
            total = np.full(live, -np.inf)
            for length in range(1, min(len(arcs), end) + 1):
                piece = arcs[length - 1][starts[:live] + end - length]
                at = np.flatnonzero(piece >= 0)
                total[at] = np.logaddexp(total[at], prefix[places[at] + end - length] + self.log_p[piece[at]])
            prefix[places[:live] + end] = total
        return order, sizes, starts, places, arcs, prefix

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """The natural log-probability of each word, over all its segmentations."""
        result = np.zeros(len(words))
        for first in range(0, len(words), WORDS_AT_ONCE):
            order, sizes, _, places, _, prefix = self._forward(words[first : first + WORDS_AT_ONCE])
            result[first + order] = prefix[places + sizes] + self.log_p[-1]
        return result

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` copies of the words, on average over their
        segmentations by probability."""
        used = np.zeros(len(self.log_p))
        used[-1] = counts.sum()
        for first in range(0, len(words), WORDS_AT_ONCE):
            order, sizes, starts, places, arcs, prefix = self._forward(words[first : first + WORDS_AT_ONCE])
            weight = counts[first + order]
            whole = prefix[places + sizes]
            suffix = np.full(len(prefix), -np.inf)
            suffix[places + sizes] = 0
            for back in range(1, int(sizes.max(initial=0)) + 1):
                live = int(np.searchsorted(-sizes, -back, side="right"))
                start = sizes[:live] - back
                total = np.full(live, -np.inf)
                for length in range(1, min(len(arcs), back) + 1):
                    piece = arcs[length - 1][starts[:live] + start]
                    at = np.flatnonzero(piece >= 0)
                    rest = self.log_p[piece[at]] + suffix[places[at] + start[at] + length]
                    total[at] = np.logaddexp(total[at], rest)
                    share = np.exp(prefix[places[at] + start[at]] + rest - whole[at]) * weight[at]
                    used += np.bincount(piece[at], share, len(used))
                suffix[places[:live] + start] = total
        return used


def spelt(words: list[str]) -> list[bytes]:
    """Words as the lattice sees them: a space, then the word."""
    return [b" " + word.encode() for word in words]


def vocabulary_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The lower-case pieces of a SentencePiece file that lie within one word, and starting weights
    from their scores: bytes first, the end of a word last."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, weights = [], []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        body = piece.removeprefix("▁")
        special = processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
        spelling = piece.replace("▁", " ").encode()
        if special or "▁" in body or body.split() != [body] or body.lower() != body or len(spelling) < 2:
            continue
        pieces.append(spelling)
        weights.append(1 / (100 - processor.get_score(i)))
    return pieces, np.array([1e-4] * 256 + weights + [0.2 * sum(weights)])


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, count, by_lang)`` over all ``texts(lang, text)``, ``by_lang`` being a map of counts.

    The end of each text counts as the word ``END``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                words, langs = split_words(part["text"], SPACED), part["lang"].dictionary_encode()
                lang, width = langs.indices.to_numpy(), len(words.vocabulary) + 1
                codes = np.append(words.codes, np.full(len(part), width - 1))
                owners = np.append(words.text_of_word(), np.arange(len(part)))
                pairs, times = np.unique(lang[owners].astype(np.int64) * width + codes, return_counts=True)
                names = pa.concat_arrays([words.vocabulary, pa.array([END])])
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(pairs % width)), langs.dictionary.take(pa.array(pairs // width)), pa.array(times)],
                    ["word", "lang", "count"],
                )

    return (
        texts.select("lang", "text")
        .mapInArrow(count, "word string, lang string, count long")
        .groupBy("word", "lang")
        .agg(F.sum("count").alias("count"))
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by_lang"))
    )


def fit_lattice(counts: DataFrame, vocabulary: str, steps: int = FITTING_STEPS) -> Lattice:
    """Piece probabilities for the distinct words of a corpus.

    Each task sends back one number per piece of the vocabulary, whatever the corpus holds.
    """
    pieces, weights = vocabulary_pieces(vocabulary)
    for _ in range(steps):
        lattice = Lattice(pieces, weights)

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(lattice.log_p))
            for batch in batches:
                words = spelt(batch["word"].to_pylist())
                used += lattice.expected_counts(words, np.ones(len(words)))
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], ["piece", "used"])

        words = counts.where(F.col("word") != END).select("word")
        totals = words.mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used")).collect()
        weights = np.full(len(weights), 0.1)  # every piece stays possible
        for piece, used in totals:
            weights[piece] += used
    return Lattice(pieces, weights)


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    vocabulary: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Log10-probabilities of every text of ``docs`` under models learnt from ``training``.

    ``score`` is the probability of the text and its language; ``base_score`` that of a plain model
    of whole words with one added to each count.  Also ``n_tokens`` (words and one end),
    ``n_known`` (those that the training texts have) and ``train_tokens``.  Words are split at ASCII
    white space, A-Z lower-cased; a null text is empty, which is an end alone.  A null language is
    one of its own, and a language without training texts is scored by the words of all.

    Common words are looked up in a table of bounded size sent to every task.  Only the rarer ones
    are shuffled, as hashes, to meet their counts.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    counts = stored(word_counts(training.select(lang.alias("lang"), F.col(text_col).alias("text"))))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    by_lang = counts.select("word", F.explode("by_lang").alias("lang", "count")).groupBy("lang").agg(
        F.sum("count"), F.count("*"), F.sum(F.when(F.col("word") == END, F.col("count")))
    )
    # One row per language: tokens, distinct words, texts.  Row 0 stands for all languages.
    sizes = {None: (total, distinct, 0)} | {r[0]: tuple(r)[1:] for r in by_lang.orderBy("lang").collect()}
    tokens, types, texts = (np.maximum(np.array(x, float), 1) for x in zip(*sizes.values(), strict=True))
    log_share = np.log10(texts / texts.sum())
    lattice = fit_lattice(counts, vocabulary)
    common = [(END, 0, {})] + [tuple(r) for r in counts.where(F.col("count") * COMMON >= total).orderBy("word").collect()]
    common = common[1:] if len(common) > 1 and common[1][0] == END else common
    names = pa.array([word for word, _, _ in common], pa.string())
    of_all = np.array([count for _, count, _ in common], float)
    of_lang = np.array([of_all, *([c.get(lang, 0) for _, _, c in common] for lang in list(sizes)[1:])], float)
    spelling = lattice.log_probabilities(spelt(names.to_pylist())) / np.log(10)
    spelling[0] = -np.inf  # an end cannot be spelt
    whole = np.maximum(of_lang - DISCOUNT, 0) + DISCOUNT * types[:, None] * 10**spelling
    log_word = np.log10(np.maximum(whole, 1e-3) / tokens[:, None])
    log_base = np.log10(of_all + 1) - np.log10(total + distinct + 1)
    languages = pa.array(list(sizes)[1:], pa.string())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                words = split_words(part["text"], SPACED)
                text, size, width = words.text_of_word(), len(part), len(words.vocabulary) + 1
                lang = pc.index_in(part["lang"], value_set=languages).fill_null(-1).to_numpy() + 1
                place = pc.index_in(words.vocabulary, value_set=names).fill_null(-1).to_numpy()[words.codes]
                known = place >= 0
                pairs, times = np.unique(text[~known] * width + words.codes[~known], return_counts=True)
                owner, code = np.divmod(pairs, width)
                rarer = np.unique(code)
                spelling = np.zeros(width)
                spelling[rarer] = lattice.log_probabilities(spelt(words.vocabulary.take(pa.array(rarer)).to_pylist()))
                row, none = part["row"].to_numpy(), np.zeros(len(pairs))
                text, place = text[known], place[known]
                # One row for the text itself, under a key of its own, and one per rarer word.
                columns = {
                    "row": np.append(row, row[owner]),
                    "word": np.append(row, hash_strings(words.vocabulary)[code].view(np.int64)),
                    "times": np.append(np.zeros(size), times).astype(np.int32),
                    "lang": np.append(lang, lang[owner]).astype(np.int32),
                    "spelling": np.append(np.zeros(size), spelling[code] / np.log(10)).astype(np.float32),
                    "n_tokens": np.append(np.diff(words.starts) + 1, none).astype(np.int64),
                    "n_known": np.append(np.bincount(text, minlength=size) + (total > 0), none).astype(np.int64),
                    "base": np.append(np.bincount(text, log_base[place], size) + log_base[0], none),
                    "score": np.append(
                        np.bincount(text, log_word[lang[text], place], size) + log_word[lang, 0] + log_share[lang], none
                    ),
                }
                ids = part["id"].take(pa.array(np.append(np.arange(size), owner)))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], ["id", *columns])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(hash_strings(batch["word"]).view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, batch["count"], batch["by_lang"]], ["word", "count", "by_lang"])

    source = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), lang.alias("lang"), F.monotonically_increasing_id().alias("row")
    )
    kind = source.schema["id"].dataType.simpleString()
    parts = source.mapInArrow(
        score,
        f"id {kind}, row long, word long, times int, lang int, spelling float, n_tokens long, n_known long, "
        "base double, score double",
    )
    rare = counts.where(F.col("count") * COMMON < total).mapInArrow(hashed, "word long, count long, by_lang map<string,long>")
    joined = parts.join(rare, "word", "left")

    def of(values: np.ndarray) -> Column:
        return F.element_at(F.array(*(F.lit(float(v)) for v in values)), F.col("lang") + 1)

    seen = F.coalesce("count", F.lit(0))
    name = F.element_at(F.array(*(F.lit(x) for x in sizes)), F.col("lang") + 1)
    seen_here = F.when(F.col("lang") == 0, seen).otherwise(F.coalesce(F.try_element_at("by_lang", name), F.lit(0)))
    base = F.log10(seen + 1) - F.lit(float(np.log10(total + distinct + 1)))
    whole = F.greatest(seen_here - DISCOUNT, F.lit(0.0))
    # Far below the whole word's share, the sum would round to zero; the logarithm alone stays exact.
    spelt_log = F.col("spelling") + F.log10(DISCOUNT * of(types))
    word = F.when(whole == 0, spelt_log).otherwise(F.log10(whole + F.pow(F.lit(10.0), spelt_log))) - F.log10(of(tokens))
    return (
        joined.groupBy("row", "id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.col("times") * base).alias("base_score"),
            F.sum(F.col("score") + F.when(F.col("times") > 0, F.col("times") * word).otherwise(0.0)).alias("score"),
        )
        .select(
            F.col("id").alias(id_col),
            "n_tokens",
            "n_known",
            F.lit(int(total)).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )

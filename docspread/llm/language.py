"""Language of texts, and spans of each language in mixed texts.

A word's script narrows its candidate languages to those written in it. Every
candidate scores the word by its character sequences, and the Viterbi
algorithm finds the best labelling of the whole text, where each switch of
language costs a fixed penalty.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.tables import read_table
from .batches import by_piece, prepare

# Words of lower-case text: runs of ASCII letters and of all characters beyond ASCII.
WORDS = re.compile("[a-z\u0080-\U0010ffff]+")
UNKNOWN = "und"
SWITCH = 12.0
IMPOSSIBLE = -100.0
CACHED_WORDS = 400_000
PIECE_BYTES = 16 << 20
# Parts of each language that are ranked apart before the whole.
PARTS = 1000

# First code point of each script's main ranges; letters of other ranges count as the range below them.
SCRIPTS = [(0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
           (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0E00, "Thai"),
           (0x0E80, "Lao"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1E00, "Latin"),
           (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
           (0xD7B0, "Han"), (0xFB00, "Latin"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0x20000, "Han")]
STARTS = [start for start, _ in SCRIPTS]


def script(word: str) -> str:
    return SCRIPTS[bisect_right(STARTS, ord(word[0])) - 1][1]


def grams(word: str) -> list[str]:
    """The word itself and its three-character sequences, ends marked."""
    marked = f" {word} "
    return [marked, *[marked[i:i + 3] for i in range(len(word))]]


@dataclass(frozen=True)
class Languages:
    """Per language, log chances of character sequences and the scripts it is written in.

    ``numbers`` has each sequence's row in ``chances``; row 0 is for unseen ones.
    """

    names: list[str]
    numbers: dict[str, int]
    chances: np.ndarray
    scripts: dict[str, np.ndarray]


def fit(texts: list[tuple[str, str]]) -> Languages | None:
    """Learn from ``(language, text)`` pairs; None without any."""
    counts: dict[str, Counter] = {}
    written: dict[str, Counter] = {}
    for lang, text in texts:
        words = Counter(WORDS.findall(text.lower()))
        here, scripts = counts.setdefault(lang, Counter()), written.setdefault(lang, Counter())
        for word, n in words.items():
            scripts[script(word)] += n
            for gram in grams(word):
                here[gram] += n
    names = sorted(counts)
    if not names:
        return None
    totals = np.array([sum(counts[lang].values()) for lang in names]) + 1.0
    kept = sorted({g for c in counts.values() for g, n in c.items() if n > 2})
    seen = np.array([[0] * len(names), *([counts[lang][g] for lang in names] for g in kept)])
    used = {s for c in written.values() for s in c}
    # A stray foreign word does not make its script one of the language's own.
    scripts = {s: np.array([written[lang][s] > 0.01 * sum(written[lang].values()) for lang in names]) for s in used}
    return Languages(names, {g: i for i, g in enumerate(kept, 1)}, np.log(seen + 0.5) - np.log(totals),
                     {s: m for s, m in scripts.items() if m.any()})


class WordTable:
    """Scores of the words seen by this task, one row per word and one column per language."""

    def __init__(self, model: Languages):
        self.model, self.numbers, self.rows = model, {}, np.zeros((0, len(model.names)), np.float32)

    def look_up(self, words: list[str]) -> np.ndarray:
        """Row numbers of the words; new words are scored together."""
        if len(self.numbers) > CACHED_WORDS:
            self.__init__(self.model)
        new = list(set(words).difference(self.numbers))
        if new:
            number = self.model.numbers.get
            parts = [[number(g, 0) for g in grams(w)] for w in new]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            rows = np.fromiter(chain.from_iterable(parts), np.int64, sizes.sum())
            found = np.add.reduceat(self.model.chances[rows], np.cumsum(sizes) - sizes)
            found -= found.max(1, keepdims=True)
            for i, w in enumerate(new):
                mask = self.model.scripts.get(script(w))
                if mask is not None and not mask.all():
                    found[i] = np.where(mask, found[i] - found[i][mask].max(), IMPOSSIBLE)
            self.numbers.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.rows = np.concatenate([self.rows, found.astype(np.float32)])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))


def viterbi(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Best language of every word of several texts at once.

    ``scores`` has the texts' words one after the other. Texts advance
    together, a word at a time, longest first so that finished ones drop out.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    stay, top = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    for t, n in enumerate(active):
        at, now = starts[:n] + t, best[:n]
        leader = now.argmax(1)
        jump = now[np.arange(n), leader][:, None] - switch
        top[at], stay[at] = leader, now >= jump
        best[:n] = np.maximum(now, jump) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    current = best.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = current[:n]
        current[:n] = np.where(stay[at, current[:n]], current[:n], top[at])
    return labels


RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
    [("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])))])


def identify(texts: list[str | None], table: WordTable) -> pa.Array:
    """Language with most letters, its share of the letters, and the spans of each text."""
    words = [WORDS.findall((t or "").lower()) for t in texts]
    lengths = np.array([len(w) for w in words])
    flat = list(chain.from_iterable(words))
    numbers = table.look_up(flat)
    labels = viterbi(table.rows[numbers], lengths)
    letters = np.fromiter(map(len, flat), np.int64, len(flat))
    names, rows, start = table.model.names, [], 0
    for n, text_words in zip(lengths, words):
        if not any(c.isalpha() for w in text_words for c in w):
            start += n
            rows.append({"lang": UNKNOWN, "score": 0.0, "spans": []})
            continue
        own, size = labels[start:start + n], letters[start:start + n]
        share = np.bincount(own, size, len(names)) / size.sum()
        cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), int(n)]
        rows.append({"lang": names[share.argmax()], "score": float(share.max()),
                     "spans": [{"lang": names[own[a]], "first_word": a, "n_words": b - a} for a, b in zip(cuts, cuts[1:])]})
        start += n
    return pa.array(rows, RESULT)


def language(spark: SparkSession, text: Column | str, model: Languages | None) -> Column:
    """``lang``, ``score`` and ``spans`` of each whole text; ``und`` without letters or without a model."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(model or Languages([UNKNOWN], {}, np.zeros((1, 1)), {}))

    @F.arrow_udf("lang string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(shared.value)
        yield from by_piece(lambda part: identify(part, table), RESULT, PIECE_BYTES)(texts)

    return run(text)


def fit_languages(docs: DataFrame, per_language: int = 300) -> Languages | None:
    """Learn from whole texts of at most ``per_language`` documents of each value of ``lang``.

    Ids are chosen first, in the order of a hash, and written, so Spark knows
    how few they are and need not move the texts of other documents. They are chosen within
    parts of a language before they are chosen within all of it, so no task ranks a whole language.
    """
    spark, path = docs.sparkSession, fresh_location(docs.sparkSession, "language_sample")
    chosen = docs.where("lang IS NOT NULL").select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= per_language).drop("turn")
    chosen.select("doc_id", F.col("lang").alias("label")).write.parquet(path)
    rows = docs.select("doc_id", "text").join(spark.read.parquet(path), "doc_id").select("label", "text").toArrow()
    return fit([(r["label"], r["text"] or "") for r in rows.to_pylist()])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one document in three is held out of the learning, for measuring."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(spark, "text", model).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.spans"))

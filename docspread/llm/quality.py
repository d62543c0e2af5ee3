"""Quality rules for documents: fixed rules first, then boosted trees over document statistics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import boosting
from .batches import by_piece, prepare
from .training import labelled_sample

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
UPPER, DIGITS, MARKS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "09", "!/"))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct", "n_upper", "n_digits", "n_marks")
# What the trees see, and whether more of it may only lower (-1) the chance that a document is good.
FEATURES = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1,
            "distinct words": 0, "upper case": -1, "digits": 0, "marks": 0}
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def repeated_words(ids: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice; ``ids`` numbers the text's words from 0."""
    if len(ids) < 4:
        return 0
    size = int(ids.max()) + 1
    pairs = ids[:-2] * size + ids[1:-1]
    if size >= 1 << 21:  # a third factor would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs * size + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(ids) - 2 + shift] |= again
    return int(covered.sum())


def count_text(text: str) -> tuple[int, ...]:
    """The statistics named in ``COUNTS``; words are runs without ASCII white space."""
    raw = text.encode("utf-8", "replace")
    words, numbers = raw.split(), defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(ids), len(lines), len(numbers),
            *(len(raw) - len(raw.translate(None, chars)) for chars in (UPPER, DIGITS, MARKS)))


def features(counts: np.ndarray) -> np.ndarray:
    """Rows of ``COUNTS`` as the shares and averages named in ``FEATURES``."""
    words, chars, symbols, dup_lines, repeated, lines, distinct, upper, digits, marks = counts.T.astype(float)
    w, c = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([np.log1p(words), chars / w, symbols / c, dup_lines / np.maximum(lines, 1), repeated / w,
                     distinct / w, upper / c, digits / c, marks / c], axis=1)


COUNTED = pa.struct([(name, pa.int64()) for name in COUNTS] + [("good", pa.float64())])


def assess(spark: SparkSession, text: Column | str, trees: boosting.Trees | None = None) -> Column:
    """Struct of the statistics in ``COUNTS`` and ``good``, the trees' score (1 without trees). NULL has no words."""
    prepare(spark)

    def work(texts: list[str | None]) -> pa.Array:
        counts = np.array([count_text(t or "") for t in texts], np.int64)
        good = trees.probability(features(counts)) if trees else np.ones(len(texts))
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(good)], [*COUNTS, "good"])

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS) + ", good double")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from by_piece(work, COUNTED)(texts)

    return run(text)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 5_000) -> boosting.Trees | None:
    """Learn from at most ``per_class`` documents of either ``quality`` label; None unless both labels occur."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    rows = sample.select(assess(docs.sparkSession, "text").alias("s"), "label").select(*(f"s.{c}" for c in COUNTS), "label")
    table = rows.toArrow()
    label = table["label"].to_numpy()
    if len(np.unique(label)) < 2:
        return None
    counts = np.stack([table[c].to_numpy() for c in COUNTS], axis=1)
    return boosting.fit(features(counts), label, tuple(FEATURES.values()))


def verdicts(docs: DataFrame, trees: boosting.Trees | None, name: str = "quality") -> DataFrame:
    """Add the struct ``name`` to every row: statistics, ``good``, ``base_failed`` and ``kept``.

    A document fails the fixed rules with fewer than 50 words or with more
    than half of them in repeated windows; the trees judge the others. A
    column of the same name is replaced.
    """
    s = F.col(name)
    failed = (s.n_words < LEAST_WORDS) | (100 * s.n_repeat_words > MOST_REPEATED_PERCENT * s.n_words)
    return (docs.withColumn(name, assess(docs.sparkSession, "text", trees))
            .withColumn(name, s.withField("base_failed", failed).withField("kept", ~failed & (s.good >= 0.5))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trees = fit_quality(docs, read_table(spark, folder, "labels"))
    return verdicts(docs, trees).select(
        "doc_id", *(f"quality.{c}" for c in (*COUNTS[:5], "base_failed", "kept", "good")))

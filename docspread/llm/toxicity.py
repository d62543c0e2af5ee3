"""Toxicity by multiple-instance learning: labels of documents teach a model of sentences.

A document is toxic if any of its sentences is, so its score is the noisy-or
of its sentences' scores. A sentence's score is the logistic of a bias plus
the weights of its words' character sequences, so unseen endings of a known
stem still count. Weights without a use are driven to exactly zero, which
keeps long clean documents clean.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import by_piece, prepare
from .recent import Recent
from .training import labelled_sample

# Words of lower-case text: runs of ASCII letters and of all characters beyond ASCII.
TOKENS = re.compile("[a-z\u0080-\U0010ffff]+|[.!?\n]")
SENTENCES = re.compile(r"[^.!?\n]+")
SPAN = 5
ENDS = {".", "!", "?", "\n"}


def grams(word: str) -> list[str]:
    """Features of a word: its five-character sequences, ends marked, and the word itself."""
    marked = f"^{word}$"
    return [marked, *[marked[i:i + SPAN] for i in range(len(marked) - SPAN + 1 if len(marked) > SPAN else 0)]]


def word_scores(weights: dict[str, float]) -> Recent:
    """Weight of each word, kept while the word is in use. Sentence ends are NaN."""
    return Recent(lambda word: np.nan if word in ENDS else sum([weights.get(g, 0.0) for g in grams(word)]))


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def sentence_scores(text: str, scores: Recent, bias: float) -> np.ndarray:
    """Score of every sentence that has a word; a repeated word counts once in a sentence."""
    tokens = TOKENS.findall(text.lower())
    weight = np.fromiter(map(scores.__getitem__, tokens), float, len(tokens))
    end = np.isnan(weight)
    sentence = np.cumsum(end)
    has_words = np.bincount(sentence[~end]) > 0
    heavy = np.flatnonzero(~end & (weight != 0))
    total = np.zeros(len(has_words))
    for at, word in set(zip(sentence[heavy].tolist(), map(tokens.__getitem__, heavy.tolist()))):
        total[at] += scores[word]
    return logistic(bias + total[has_words])


def noisy_or(sentences: np.ndarray) -> float:
    return float(1 - np.prod(1 - sentences))


def offending(text: str, scores: Recent, bias: float) -> list[dict]:
    """Sentences scored 0.5 or more, or the highest one if none is, with their place in the text."""
    found = [{"start": m.start(), "sentence": m[0], "score": float(s[0])} for m in SENTENCES.finditer(text)
             if len(s := sentence_scores(m[0], scores, bias))]
    return [s for s in found if s["score"] >= 0.5] or [max(found, key=lambda s: s["score"])]


def fit(texts: list[str], labels: np.ndarray, rounds: int = 80, rate: float = 0.5, sparsity: float = 3e-5,
        bias: float = -9.0) -> tuple:
    """Weights and bias that maximise the likelihood of document labels under the noisy-or."""
    numbers, features = defaultdict(count().__next__), defaultdict(count().__next__)
    word_of, sentence_of, doc_of = [], [], []
    for doc, text in enumerate(texts):
        for part in SENTENCES.findall(text.lower()):
            if words := set(TOKENS.findall(part)):
                word_of += map(numbers.__getitem__, words)
                sentence_of += [len(doc_of)] * len(words)
                doc_of.append(doc)
    word_of, sentence_of, doc_of = (np.array(x, np.int64) for x in (word_of, sentence_of, doc_of))
    parts = [[features[g] for g in grams(w)] for w in numbers]
    sizes = np.array([len(p) for p in parts], np.int64)
    feature_of = np.fromiter(chain.from_iterable(parts), np.int64, sizes.sum())
    starts = np.cumsum(sizes) - sizes
    toxic = labels[doc_of] == 1
    weights = np.zeros(len(features))
    seen, seen_bias = np.full(len(features), 1e-8), 1e-8
    for _ in range(rounds):
        z = bias + np.bincount(sentence_of, np.add.reduceat(weights[feature_of], starts)[word_of], len(doc_of))
        p = logistic(z)
        clean = np.exp(np.bincount(doc_of, -np.logaddexp(0, z), len(texts)))[doc_of]
        pull = np.where(toxic, p * clean / np.maximum(1 - clean, 1e-12), -p) / len(texts)
        by_word = np.bincount(word_of, pull[sentence_of], len(numbers))
        slope = np.bincount(feature_of, np.repeat(by_word, sizes), len(features))
        seen += slope**2
        step = rate / np.sqrt(seen)
        moved = weights + step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        seen_bias += pull.sum() ** 2
        bias += rate * pull.sum() / np.sqrt(seen_bias)
    return {g: w for g, w in zip(features, weights.tolist()) if w}, float(bias)


RESULT = pa.struct([("score", pa.float64()), ("offending", pa.list_(pa.struct(
    [("start", pa.int64()), ("sentence", pa.string()), ("score", pa.float64())])))])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1_500) -> tuple | None:
    """Learn from at most ``per_class`` whole documents of either ``toxic`` label; None unless both labels occur."""
    sample = labelled_sample(docs, labels, "toxic", per_class).toArrow()
    label = sample["label"].to_numpy()
    if len(np.unique(label)) < 2:
        return None
    return fit([t or "" for t in sample["text"].to_pylist()], label)


def toxicity(spark: SparkSession, text: Column | str, model: tuple | None) -> Column:
    """``score`` (0 to 1) of each whole text and, from 0.5 on, its offending sentences.

    A text without words, NULL included, scores 0; so does every text without a model.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(model or ({}, -np.inf))

    @F.arrow_udf("score double, offending array<struct<start: long, sentence: string, score: double>>")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        scores = word_scores(weights)

        def work(part: list[str | None]) -> pa.Array:
            total = [noisy_or(sentence_scores(t or "", scores, bias)) for t in part]
            return pa.array([{"score": s, "offending": offending(t, scores, bias) if s >= 0.5 else []}
                             for t, s in zip(part, total)], RESULT)

        yield from by_piece(work, RESULT)(texts)

    return run(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one document in five are held out, for measuring."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, "text", model).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                    "t.offending"))

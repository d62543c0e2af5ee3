"""Rank all documents for each of a set of search texts, by dense matrix products.

Only the terms of the search texts count, so a block of documents is a small
dense matrix: one row per document, one column per search term, holding the term's impact in
the document. Multiplied by the matrix of term weights it gives the scores of all documents
for all search texts at once. The products run on floating-point BLAS yet are exact: weights and
impacts are integers, and a product covers so few terms that no sum reaches 2^53.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, fresh_location
from ..sources.tables import read_table
from .batches import pieces, prepare, release_memory

# Letters A-Z become lower case, and ASCII characters other than letters and digits white space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
# Distinct search texts and terms ranked in one pass over the documents.
PASS_ITEMS = 4096
PASS_TERMS = 200_000
# Sizes of the matrix tiles.
TILE_DOCS = 1024
TILE_TERMS = 2048
TILE_ITEMS = 256
# An impact stays below this; with the weights of up to 2^63 documents, a tile's sums stay below 2^53.
IMPACT = 10**6
assert TILE_TERMS * IMPACT * 1000 * math.log(2**64) < 2**53


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


POSTINGS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32()))])
POSTINGS_DDL = "doc_id long, n long, terms array<int>, tf array<int>"


def write_postings(docs: DataFrame, terms: dict[bytes, int], path: str) -> None:
    """Store, for every document with a term, its length and how often it holds each of the search terms."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        numbers = known.value
        for batch in batches:
            start = 0
            for texts in pieces(batch.column("text")):
                ids, rows = batch.column("doc_id").slice(start, len(texts)), []
                for doc_id, text in zip(ids.to_pylist(), texts.to_pylist()):
                    if words := terms_of(text):
                        counts = Counter(words)
                        held = counts.keys() & numbers.keys()
                        rows.append((doc_id, len(words), [numbers[t] for t in held], [counts[t] for t in held]))
                start += len(texts)
                columns = zip(*rows) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, POSTINGS)], schema=POSTINGS)

    docs.select("doc_id", "text").mapInArrow(count, POSTINGS_DDL).write.parquet(path)


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Best:
    """The ``most`` best documents of each item among those added; equal scores by ascending id, missing ids last."""

    def __init__(self, items: int, most: int):
        self.most, self.least = most, np.ones(items, np.int64)
        self.rows = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """``scores`` has a row per item, from number ``first`` on, and a column per document."""
        item, doc = np.nonzero(scores >= self.least[first:first + len(scores), None])
        new = item + first, scores[item, doc], ids[doc], missing[doc]
        item, score, doc, gone = map(np.concatenate, zip(self.rows, new))
        order = np.lexsort((doc, gone, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        kept, last = order[place < self.most], order[place == self.most - 1]
        self.rows = item[kept], score[kept], doc[kept], gone[kept]
        self.least[item[last]] = score[last]


class Items:
    """The terms of a pass's items, cut into tiles of few items and few terms."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray):
        self.terms, self.weights = terms, weights

    def score(self, tf: np.ndarray, row: np.ndarray, term: np.ndarray, m: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """First item and scores of every tile of items, from the postings of one tile of documents."""
        impact = 10**9 * tf // (1000 * tf + 20 * m[row])
        for first in range(0, len(self.terms), TILE_ITEMS):
            items = self.terms[first:first + TILE_ITEMS]
            of_item, asked = np.repeat(np.arange(len(items)), list(map(len, items))), np.concatenate(items)
            vocabulary, scores = np.unique(asked), np.zeros((len(items), len(m)), np.int64)
            for start in range(0, len(vocabulary), TILE_TERMS):
                part = vocabulary[start:start + TILE_TERMS]
                column = np.full(len(self.weights), -1)
                column[part] = np.arange(len(part))
                weights, impacts = np.zeros((len(items), len(part))), np.zeros((len(m), len(part)))
                mine, held = column[asked] >= 0, column[term] >= 0
                weights[of_item[mine], column[asked[mine]]] = self.weights[asked[mine]]
                impacts[row[held], column[term[held]]] = impact[held]
                scores += (weights @ impacts.T).astype(np.int64)
            yield first, scores


BEST = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def best_documents(postings: DataFrame, items: Items, documents: int, length: int, most: int) -> DataFrame:
    """``item, doc_id, score`` of the best documents of every task; the best of all are among them."""
    shared = postings.sparkSession.sparkContext.broadcast((items.terms, items.weights))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best = Items(*shared.value), Best(len(shared.value[0]), most)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCS):
                doc_id, n, terms, tf = batch.slice(start, TILE_DOCS).columns
                m = 50 + 50 * n.to_numpy() * documents // length
                row = np.repeat(np.arange(len(m)), terms.value_lengths().to_numpy())
                for first, scores in asked.score(tf.flatten().to_numpy().astype(np.int64), row, terms.flatten().to_numpy(), m):
                    best.add(first, scores, doc_id.fill_null(0).to_numpy(), doc_id.is_null().to_numpy(zero_copy_only=False))
        item, score, doc, gone = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, mask=gone), pa.array(score)], schema=BEST)

    return postings.mapInArrow(look, "item int, doc_id long, score long")


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every item, stored: ``item_id, term``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms_of(text))) for text in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)),
                                              pa.array([t for terms in found for t in terms], pa.binary())], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, term binary").distinct().checkpoint()


def passes(asked: DataFrame) -> Iterator[list]:
    """Rows of ``asked`` in parts of whole items, each within the limits of a pass unless it is a single item."""
    parts = 1
    while True:
        part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
        sizes = asked.groupBy(part.alias("part"), "item_id").count().groupBy("part").agg(
            F.count(F.lit(1)).alias("items"), F.sum("count").alias("terms"))
        if sizes.where(f"items > 1 AND (items > {PASS_ITEMS} OR terms > {PASS_TERMS})").isEmpty():
            break
        parts *= 2
    for number in range(parts):
        if rows := asked.where(part == number).collect():
            yield rows


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents of each item, among those that share a term with it.

    Items are told apart by ``item_id``: texts that share one, or have none, are one
    item. NULL and empty texts have no terms, so they are neither ranked nor
    found. Repeated documents are each ranked; equal scores go by ascending ``doc_id``, missing ones last.
    """
    spark = docs.sparkSession
    prepare(spark)
    ensure_checkpoint_dir(spark)
    kind = items.schema["item_id"].dataType.simpleString()
    ranked = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for rows in passes(item_terms(items)):
        numbers = {term: i for i, term in enumerate(sorted({bytes(r.term) for r in rows}))}
        terms: dict[object, list[int]] = {}
        for r in rows:
            terms.setdefault(r.item_id, []).append(numbers[bytes(r.term)])
        path = fresh_location(spark, "search_postings")
        write_postings(docs, numbers, path)
        postings = spark.read.parquet(path)
        documents, length = postings.agg(F.count(F.lit(1)), F.sum("n")).first()
        holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(numbers))], np.int64)
        found = best_documents(postings, Items([np.array(t) for t in terms.values()], weights), documents, length or 1, most)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        names = spark.createDataFrame(list(enumerate(terms)), f"item int, item_id {kind}")
        ranked.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
                      .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, ranked[1:] or ranked)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents nearest in wording to each benchmark item, to see where its contents may come from."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

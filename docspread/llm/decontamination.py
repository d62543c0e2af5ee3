"""Find benchmark passages in a corpus with a stored positional index.

The index has one row per block of documents: the block's terms in order,
and for every term the ascending positions at which it occurs. Positions run
through the whole block, with a gap between documents that no phrase can
bridge. A phrase is found by starting from its rarest term's positions and
intersecting them, shifted by the terms' distance, with the next rarer lists.
Blocks are searched where they lie, so neither a frequent term nor a passage
that many documents share gathers in one task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.tables import read_table
from .batches import prepare, release_memory

# Runs of ASCII letters, digits and all characters beyond ASCII; letters A-Z compare without case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
# Windows, each with the id of one item, searched in one pass over the index; more are searched in further passes.
ITEMS_PER_PASS = 20_000
PASS_BYTES = 4 << 20
BLOCK_CHARS = 4 << 20

BLOCK = pa.schema([("doc_ids", pa.list_(pa.int64())), ("starts", pa.binary()), ("lengths", pa.binary()),
                   ("terms", pa.binary()), ("offsets", pa.binary()), ("positions", pa.binary())])
BLOCK_DDL = "doc_ids array<long>, starts binary, lengths binary, terms binary, offsets binary, positions binary"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class Block:
    """Postings of one block of documents."""

    def __init__(self, row: dict):
        self.starts, self.lengths, self.offsets, self.positions = (
            np.frombuffer(row[c], np.int32) for c in ("starts", "lengths", "offsets", "positions"))
        self.number = {t: i for i, t in enumerate(row["terms"].split(b"\n"))}

    @staticmethod
    def build(texts: Sequence[str | None], gap: int) -> dict:
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        docs = [list(map(numbers.__getitem__, words_of(t))) for t in texts]
        lengths = np.array([len(d) for d in docs], np.int32)
        starts = np.cumsum(lengths + gap, dtype=np.int64) - lengths - gap
        terms = np.fromiter(chain.from_iterable(docs), np.int32, lengths.sum())
        place = np.arange(len(terms)) + np.repeat(np.arange(len(docs)) * gap, lengths)
        order = np.argsort(terms, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(numbers)))])
        return {"starts": starts.astype(np.int32).tobytes(), "lengths": lengths.tobytes(),
                "terms": b"\n".join(numbers), "offsets": offsets.astype(np.int32).tobytes(),
                "positions": place[order].astype(np.int32).tobytes()}

    def postings(self, term: bytes) -> np.ndarray:
        i = self.number.get(term)
        return self.positions[:0] if i is None else self.positions[self.offsets[i]:self.offsets[i + 1]]

    def phrase(self, words: Sequence[bytes]) -> np.ndarray:
        """Positions at which the words stand one after the other."""
        lists = sorted(((self.postings(w), at) for at, w in enumerate(words)), key=lambda p: len(p[0]))
        found = lists[0][0] - lists[0][1]
        for postings, at in lists[1:]:
            if not len(found):
                break
            found = found[among(found + at, postings)]
        return found

    def near(self, words: Sequence[bytes], slop: int) -> np.ndarray:
        """Positions of the rarest word with every other word at most ``slop`` words away, in any order."""
        lists = sorted((self.postings(w) for w in set(words)), key=len)
        found = lists[0]
        for postings in lists[1:]:
            at = np.searchsorted(postings, found - slop)
            found = found[at < len(postings)] if len(postings) else found[:0]
            at = at[at < len(postings)]
            found = found[postings[at] <= found + slop]
        return found

    def document(self, positions: np.ndarray) -> np.ndarray:
        """Which of the block's documents each position lies in."""
        return np.searchsorted(self.starts, positions, "right") - 1


def among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Whether each value occurs in the ascending list."""
    at = np.searchsorted(ascending, values)
    return ascending[np.minimum(at, len(ascending) - 1)] == values if len(ascending) else np.zeros(len(values), bool)


def write_index(docs: DataFrame, path: str, gap: int = 64) -> None:
    """Store the positional index of all whole texts; ``gap`` bounds the slop that searches may use."""
    prepare(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"doc_ids": ids} | Block.build(texts, gap)], BLOCK)

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield block()
                    ids, texts, size = [], [], 0
        if ids:
            yield block()

    docs.select("doc_id", "text").mapInArrow(build, BLOCK_DDL).write.parquet(path)


def windows(text: str | None, size: int) -> Iterator[bytes]:
    """Every run of ``size`` words, joined by spaces; a shorter text is one window, an empty one has none."""
    words = words_of(text)
    return (b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1) if words else 0))


PAIRS = pa.schema([("words", pa.binary()), ("item_id", pa.string())])
PASS = pa.schema([("asked", pa.list_(pa.binary())), ("asked_ids", pa.list_(pa.string()))])
PASS_DDL = "asked array<binary>, asked_ids array<string>"


def write_passes(items: DataFrame, window: int) -> DataFrame:
    """The distinct windows of all items (``item_id, text``), stored with one row per pass; one empty row if there are none."""
    spark, path = items.sparkSession, fresh_location(items.sparkSession, "passages")
    most = ITEMS_PER_PASS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item, text in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            found = windows(text, window)
            while part := list(islice(found, 10_000)):
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), pa.array([str(item)] * len(part))], schema=PAIRS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, ids, size = [], [], 0
        for words, item in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            asked.append(words)
            ids.append(item)
            size += len(words) + len(item)
            if len(asked) == most or size >= PASS_BYTES:
                yield pa.RecordBatch.from_pylist([{"asked": asked, "asked_ids": ids}], PASS)
                asked, ids, size = [], [], 0
        if asked:
            yield pa.RecordBatch.from_pylist([{"asked": asked, "asked_ids": ids}], PASS)

    items.select("item_id", "text").mapInArrow(cut, "words binary, item_id string").distinct().write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    full = pairs.coalesce(max(1, -(-pairs.count() // most)))
    full.mapInArrow(pack, PASS_DDL).write.parquet(f"{path}/passes")
    passes = spark.read.parquet(f"{path}/passes")
    return spark.createDataFrame([([], [])], PASS_DDL) if passes.isEmpty() else passes


MATCHES = pa.schema([("block", pa.int64()), ("doc", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                     ("item_ids", pa.list_(pa.string())), ("hits", pa.binary())])
MATCHES_DDL = "block long, doc long, doc_id long, n_words long, item_ids array<string>, hits binary"


def search(spark: SparkSession, path: str, items: list[tuple[str, str | None]], window: int,
           slop: int | None = None) -> DataFrame:
    """One row per document and pass: its words, the ids of items with a match, and a mask of the words hit.

    Without ``slop`` a match is a window of the item standing word for word;
    with it, all words of a window within ``slop`` words of its rarest one,
    which is then the word hit.
    """
    prepare(spark)
    named = spark.createDataFrame([(str(item), text) for item, text in items], "item_id string, text string")
    return search_passes(spark, path, write_passes(named, window), slop)


def search_passes(spark: SparkSession, path: str, passes: DataFrame, slop: int | None = None) -> DataFrame:
    """``search`` for stored windows: every task reads its blocks of the index and the passes from storage."""
    prepare(spark)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row)
            ends = int(block.starts[-1] + block.lengths[-1]) + 1
            hit, found = np.zeros(ends, np.int8), [set() for _ in row["doc_ids"]]
            asked: dict[bytes, list[str]] = defaultdict(list)
            for phrase, item in zip(row["asked"], row["asked_ids"]):
                asked[phrase].append(item)
            for phrase, ids in asked.items():
                words = phrase.split(b" ")
                if not all(w in block.number for w in words):
                    continue
                at = block.phrase(words) if slop is None else block.near(words, slop)
                for shift in range(len(words) if slop is None else 1):
                    hit[at + shift] = 1
                for doc in set(block.document(at).tolist()):
                    found[doc].update(ids)
            yield pa.RecordBatch.from_pylist(
                [{"block": row["block"], "doc": i, "doc_id": doc_id, "n_words": int(n), "item_ids": sorted(items),
                  "hits": np.packbits(hit[s:s + n]).tobytes() if items else None}
                 for i, (doc_id, items, s, n) in enumerate(zip(row["doc_ids"], found, block.starts, block.lengths))],
                MATCHES)

    blocks = spark.read.parquet(path).withColumn("block", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    return blocks.hint("shuffle_replicate_nl").crossJoin(passes).mapInArrow(look, MATCHES_DDL)


SUMMARY = pa.struct([("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string())])


def summarise(hits: pa.Array, item_ids: pa.Array) -> pa.Array:
    """Unite the passes' masks and item ids of each document."""
    rows = []
    for masks, passes in zip(hits.to_pylist(), item_ids.to_pylist()):
        items = sorted({i for ids in passes for i in ids})
        mask = np.bitwise_or.reduce([np.frombuffer(m, np.uint8) for m in masks]) if masks else np.zeros(0, np.uint8)
        rows.append({"n_hit": int(np.bitwise_count(mask).sum()), "n_items": len(items),
                     "items_sha256": sha256(",".join(items).encode()).hexdigest()})
    return pa.array(rows, SUMMARY)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words stand in their passages.

    The benchmark is searched in passes of at most ``ITEMS_PER_PASS`` windows,
    each against the whole index. NULL texts have no words; repeated rows of either table
    are each treated alike, and an item id that occurs twice counts once.
    """
    spark = docs.sparkSession
    path = fresh_location(spark, "positions")
    write_index(docs, path)
    passes = write_passes(benchmark.select(F.col("item_id").cast("string"), "text"), window)
    # Stored before they are united, so that no task needs two Python workers at once.
    search_passes(spark, path, passes).write.parquet(f"{path}-found")
    found = spark.read.parquet(f"{path}-found")
    if passes.count() == 1:
        each = found.withColumn("hits", F.expr("filter(array(hits), h -> h IS NOT NULL)")).withColumn(
            "item_ids", F.array("item_ids"))
    else:
        each = found.groupBy("block", "doc", "doc_id", "n_words").agg(
            F.collect_list("hits").alias("hits"), F.collect_list("item_ids").alias("item_ids"))
    summary = F.arrow_udf(summarise, "n_hit long, n_items long, items_sha256 string")
    return (each.select("doc_id", "n_words", summary("hits", "item_ids").alias("s"))
            .select("doc_id", "n_words", "s.*")
            .withColumn("contaminated", F.col("n_hit") > 0))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

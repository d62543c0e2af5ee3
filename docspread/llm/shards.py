"""Token-id shards with constant-time access by document key.

A shard is two files. ``.ids`` holds the raw ids of its documents in
ascending key order, as unsigned 16-bit integers if the vocabulary fits and
32-bit ones otherwise. ``.idx`` holds a minimal perfect hash of the keys:
bitmaps in which every key owns one set bit, whose rank is the key's slot. A slot
stores a fingerprint of its key, so absent keys are recognised, and the
place of the document's ids in the ``.ids`` file.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.tables import read_table
from . import files
from .batches import pieces, prepare
from .words import words_of

# Bits per key in each bitmap of the hash: more bits, fewer bitmaps.
SPREAD = 2
SHARD_IDS = 16 << 20


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Spread 64-bit keys evenly; different salts give independent values."""
    x = keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FINGERPRINT = 1000


class PerfectHash:
    """Slots 0 to n-1 for n distinct 64-bit keys, from bitmaps of decreasing size."""

    def __init__(self, bitmaps: Sequence[np.ndarray], fingerprints: np.ndarray):
        self.bitmaps, self.fingerprints = bitmaps, fingerprints
        counts = np.cumsum([0, *(b.sum() for b in bitmaps)])
        self.ranks = [np.cumsum(b) - 1 + before for b, before in zip(bitmaps, counts)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        bitmaps, rest = [], keys
        while len(rest):
            place = mix(rest, len(bitmaps)) % np.uint64(SPREAD * len(rest))
            alone = np.bincount(place.astype(np.int64), minlength=SPREAD * len(rest)) == 1
            bitmaps.append(alone)
            rest = rest[~alone[place]]
        made = cls(bitmaps, np.zeros(len(keys), np.uint32))
        made.fingerprints[made.place(keys)] = mix(keys, FINGERPRINT).astype(np.uint32)
        return made

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 where no bitmap has its bit."""
        slots = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, (bits, rank) in enumerate(zip(self.bitmaps, self.ranks)):
            place = mix(keys[open_], level) % np.uint64(len(bits))
            found = bits[place]
            slots[open_[found]] = rank[place[found]]
            open_ = open_[~found]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """As ``place``, with -1 also where the stored fingerprint is another key's."""
        slots = self.place(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == mix(keys[known], FINGERPRINT).astype(np.uint32)
        return np.where(known, slots, -1)


def hash_keys(keys: np.ndarray, missing: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """One 64-bit value per row from its key, or its lack of one, and its number among rows of equal key."""
    values = np.where(missing, np.uint64(0), mix(keys.view(np.uint64), 1))
    return values + copy.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + missing * np.uint64(0xA5A5A5A5A5A5A5A5)


class Shard:
    """Reader of one shard; loads the index, and ids only as asked."""

    def __init__(self, path: str):
        self.path = path
        data = np.load(io.BytesIO(files.load(path + ".idx")))
        sizes = data["bitmap_sizes"]
        bits = np.unpackbits(data["bitmaps"])[:sizes.sum()].astype(bool)
        self.hash = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [], data["fingerprints"])
        self.keys, self.missing, self.copy = data["keys"], data["missing"], data["copy"]
        self.offsets, self.lengths, self.kind = data["offsets"], data["lengths"], np.dtype(str(data["kind"]))

    @staticmethod
    def write(folder: str, keys: Sequence[int | None], ids: Sequence[bytes], kind: str) -> str:
        missing = np.array([k is None for k in keys])
        keys = np.array([k or 0 for k in keys], np.int64)
        fresh = np.r_[True, (keys[1:] != keys[:-1]) | (missing[1:] != missing[:-1])]
        copy = np.arange(len(keys)) - np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))
        hashed = hash_keys(keys, missing, copy)
        index = PerfectHash.build(hashed)
        lengths = np.array([len(i) for i in ids], np.int64) // np.dtype(kind).itemsize
        by_slot = np.argsort(index.place(hashed))
        path = files.create(folder, b"".join(ids), ".ids").removesuffix(".ids")
        out = io.BytesIO()
        np.savez(out, kind=kind, keys=keys, missing=missing, copy=copy, fingerprints=index.fingerprints,
                 bitmaps=np.packbits(np.concatenate(index.bitmaps)), bitmap_sizes=[len(b) for b in index.bitmaps],
                 offsets=(np.cumsum(lengths) - lengths)[by_slot], lengths=lengths[by_slot])
        files.create_at(path + ".idx", out.getvalue())
        return path

    def find(self, key: int | None, copy: int = 0) -> np.ndarray | None:
        """Ids of one document, read alone; None if the shard does not hold the key."""
        slot = self.hash.slots(hash_keys(np.array([key or 0], np.int64), np.array([key is None]), np.array([copy])))[0]
        if slot < 0:
            return None
        width = self.kind.itemsize
        raw = files.load_part(self.path + ".ids", int(self.offsets[slot]) * width, int(self.lengths[slot]) * width)
        return np.frombuffer(raw, self.kind)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, offset and ids of every document, each found through the index."""
        slots = self.hash.slots(hash_keys(self.keys, self.missing, self.copy))
        if (slots < 0).any():
            raise ValueError(f"{self.path}.idx does not know all of its keys")
        ids = np.frombuffer(files.load(self.path + ".ids"), self.kind)
        for key, missing, slot in zip(self.keys.tolist(), self.missing, slots):
            start = int(self.offsets[slot])
            yield None if missing else key, start, ids[start:start + int(self.lengths[slot])]


MANIFEST = pa.schema([("part", pa.int64()), ("turn", pa.int64()), ("path", pa.string()), ("n_docs", pa.int64()),
                      ("n_ids", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64())])
MANIFEST_DDL = "part long, turn long, path string, n_docs long, n_ids long, first_key long, last_key long"


def write_shards(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> None:
    """Encode every whole text, add ``end_id`` to each, and write shards in ascending ``doc_id`` order.

    The table ``folder/manifest`` lists the shards with their key ranges.
    NULL texts count as empty; rows without an id come first, and repeated
    ids stay side by side unless a shard ends between them.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(vocabulary, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, turn = words_of(spec.value), TaskContext.get().partitionId(), 0
        end, kind = words.pack([end_id]), f"<u{words.width}"
        keys, ids, size = [], [], 0

        def shard() -> pa.RecordBatch:
            named = [k for k in keys if k is not None] or [None]
            return pa.RecordBatch.from_pylist([{
                "part": part, "turn": turn, "path": Shard.write(f"{folder}/shards", keys, ids, kind),
                "n_docs": len(keys), "n_ids": size, "first_key": named[0], "last_key": named[-1]}], MANIFEST)

        for batch in batches:
            start = 0
            for texts in pieces(batch.column("text")):
                for key, text in zip(batch.column("doc_id").slice(start, len(texts)).to_pylist(), texts.to_pylist()):
                    keys.append(key)
                    ids.append(words.encode(text) + end)
                    size += len(ids[-1]) // len(end)
                    if size >= SHARD_IDS:
                        yield shard()
                        keys, ids, size, turn = [], [], 0, turn + 1
                start += len(texts)
        if keys:
            yield shard()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, MANIFEST_DDL).write.parquet(f"{folder}/manifest"))


DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the shards: ``doc_id``, ids of all documents before it, and its ids (32-bit, little-endian)."""
    prepare(spark)
    order = Window.orderBy("part", "turn").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard file, so this running sum stays small.
    shards = spark.read.parquet(f"{folder}/manifest").select(
        "path", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            rows, size = [], 0
            for key, start, ids in Shard(row["path"]).documents():
                rows.append({"doc_id": key, "start": row["before"] + start, "ids": ids.astype("<u4").tobytes()})
                size += len(ids)
                if size >= SHARD_IDS // 16:
                    yield pa.RecordBatch.from_pylist(rows, DOCUMENTS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, DOCUMENTS)

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return shards.repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, ids binary")


def find_document(spark: SparkSession, folder: str, key: int) -> np.ndarray | None:
    """Ids of one document: the manifest names the shards that may hold the key, the hash its place."""
    near = spark.read.parquet(f"{folder}/manifest").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    return next((ids for row in near.select("path").toLocalIterator()
                 if (ids := Shard(row.path).find(key)) is not None), None)


def document_shards(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token shards and read them back: place, length and checksum of each document's ids.

    ``tokenizers`` is the folder of vocabulary files, by default that of the
    environment variable TOKENIZER_DIR.
    """
    where, target = tokenizers or os.environ["TOKENIZER_DIR"], fresh_location(spark, "token_shards")
    write_shards(read_table(spark, folder, "documents"), f"{where}/word_bpe_49k.json", 2, target)
    return read_shards(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

"""Byte-level BPE: encode whole texts to token ids and decode them again.

A word starts as a doubly linked list of one symbol per byte. A priority queue
holds the mergeable neighbours by merge rank, leftmost first; an entry whose
symbols have since changed is stale and skipped. Decoding concatenates the
vocabulary's byte strings. Both follow the vocabulary file that the
``tokenizers`` library reads, special tokens inside a text included.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ..sources.tables import read_table
from .batches import by_piece, prepare
from .recent import Recent

# How byte-level vocabularies split a text into words before merging.
WORDS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """A vocabulary with its merge ranks; ``encode`` gives little-endian 32-bit ids."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        symbols, vocab = byte_symbols(), model["model"]["vocab"]
        self.strings = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        self.byte_ids = {b: vocab[c] for c, b in symbols.items()}
        self.merges = {}
        for rank, (left, right) in enumerate(model["model"]["merges"]):
            self.merges.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
        special = {t["content"]: t["id"] for t in model.get("added_tokens", ())}
        self.strings |= {i: text.encode() for text, i in special.items()}
        self.special = {text: array("I", [i]).tobytes() for text, i in special.items()}
        longest_first = sorted(map(regex.escape, special), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(longest_first)})") if special else None
        self.words = regex.compile(WORDS)
        self.known = Recent(lambda word: array("I", self.merge(word.encode("utf-8", "replace"))).tobytes())

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids = [self.byte_ids[b] for b in word]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*merges[pair], at, *pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapify(queue)
        while queue:
            _, merged, at, left, right = heappop(queue)
            gone = after[at]
            if ids[at] != left or gone == n or ids[gone] != right:
                continue
            ids[at], ids[gone] = merged, -1
            after[at] = follows = after[gone]
            if follows < n:
                before[follows] = at
                if (found := merges.get((merged, ids[follows]))) is not None:
                    heappush(queue, (*found, at, merged, ids[follows]))
            if (ahead := before[at]) >= 0 and (found := merges.get((ids[ahead], merged))) is not None:
                heappush(queue, (*found, ahead, ids[ahead], merged))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        known = self.known.__getitem__
        if self.cut is None or not any(s in text for s in self.special):
            return b"".join(map(known, self.words.findall(text)))
        return b"".join(self.special.get(part) or b"".join(map(known, self.words.findall(part)))
                        for part in self.cut.split(text))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def bpe_of(spec: str) -> ByteBPE:
    """The vocabulary, built once per Python worker."""
    return ByteBPE(spec)


CODED = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "ids": pa.binary(),
         "decoded": pa.string()}
DIGESTS = ("n_tokens", "ids_sha256", "decoded_sha256")


def encode_decode(spark: SparkSession, text: Column | str, vocabulary: str, results: Sequence[str] = tuple(CODED)) -> Column:
    """Struct of the named ``results`` of encoding each whole text and decoding it again.

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is text,
    hashed as UTF-8. ``vocabulary`` is the path of a byte-level BPE file, read once
    where the job starts. A NULL text counts as empty: no ids, and decoded to the empty string.
    """
    prepare(spark)
    with open(vocabulary, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    kind = pa.struct([(name, CODED[name]) for name in results])

    def coded(bpe: ByteBPE, text: str) -> dict:
        ids = bpe.encode(text)
        decoded = bpe.decode(ids)
        every = {"n_tokens": len(ids) // 4, "ids_sha256": sha256(ids).hexdigest(),
                 "decoded_sha256": sha256(decoded.encode()).hexdigest(), "ids": ids, "decoded": decoded}
        return {name: every[name] for name in results}

    def work(texts: list[str | None]) -> pa.Array:
        bpe = bpe_of(spec.value)
        return pa.array([coded(bpe, t or "") for t in texts], kind)

    @F.arrow_udf(from_arrow_type(kind))
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from by_piece(work, kind)(texts)

    return run(text)


def token_digests(docs: DataFrame, vocabulary: str, *more: str) -> DataFrame:
    """Encode and decode every text; per document the token count and digests of the ids and the decoded text.

    ``more`` adds ``ids`` or ``decoded`` themselves.
    """
    coded = encode_decode(docs.sparkSession, "text", vocabulary, (*DIGESTS, *more))
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, with the 50k byte-level vocabulary.

    ``tokenizers`` is the folder of vocabulary files, by default that of the
    environment variable TOKENIZER_DIR.
    """
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, folder, "documents"), f"{where}/byte_bpe_50k.json")

"""Compress vectors to short codes with exact integer arithmetic.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of that part's codebook. Distances are compared after an integer
Walsh-Hadamard transform: it gathers most of a part's size in its first
coefficients, so most entries are ruled out after a few of them. The transform
multiplies every squared distance by the same power of two, so
comparisons are exact and the distance itself is a plain division.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import salted_left_join
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .batches import prepare

# Larger integers than this are compared as Python's, which have no limit: up to it, the
# transformed distances of parts of 1,024 components fit in 64 bits.
PLAIN = 1 << 20
SUMS = pa.list_(pa.decimal128(38, 0))


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform along the last axis, zero-padded to a power of two, fewest sign changes first."""
    width = 1 << (rows.shape[-1] - 1).bit_length()
    padded = np.zeros((*rows.shape[:-1], width), rows.dtype)
    padded[..., :rows.shape[-1]] = rows
    return butterflies(padded)[..., sequency(width)]


def butterflies(rows: np.ndarray) -> np.ndarray:
    width, step = rows.shape[-1], 1
    while step < width:
        pairs = rows.reshape(*rows.shape[:-1], width // (2 * step), 2, step)
        left, right = pairs[..., 0, :], pairs[..., 1, :]
        rows = np.stack([left + right, left - right], -2).reshape(rows.shape)
        step *= 2
    return rows


@lru_cache
def sequency(width: int) -> np.ndarray:
    """The transform's coefficients in ascending order of their sign changes."""
    return np.argsort((np.diff(butterflies(np.eye(width, dtype=np.int64)), axis=0) != 0).sum(0), kind="stable")


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part, the lowest if several are, and the squared distance to it.

    Both arguments are transformed. Entries whose sum over the first
    coefficients exceeds the whole distance to a likely entry are dropped.
    """
    width = parts.shape[1]
    sums = (parts[:, :1] - entries[:, 0]) ** 2
    likely = sums.argmin(1)
    bound = ((parts - entries[likely]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums, start = sums[row, entry], 1
    while start < width:
        sums = sums + ((parts[row, start:2 * start] - entries[entry, start:2 * start]) ** 2).sum(1)
        left = sums <= bound[row]
        row, entry, sums, start = row[left], entry[left], sums[left], 2 * start
    least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(parts)))) if len(parts) else sums
    best = np.flatnonzero(sums == least[row])
    first = best[np.searchsorted(row[best], np.arange(len(parts)))]
    return entry[first], least // width


def integers(vectors: pa.Array, scale: int, length: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row per vector."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > PLAIN:
        values = np.array([int(v) for v in values], object)
    else:
        values = values.astype(np.int64)
    return values.reshape(-1, length)


def assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances, one column per part; ``codebooks`` has the axes part, entry, component."""
    if codebooks.dtype == object or vectors.dtype == object:
        vectors, codebooks = vectors.astype(object), codebooks.astype(object)
    parts = transform(vectors.reshape(len(vectors), len(codebooks), -1))
    found = [nearest(parts[:, p], book) for p, book in enumerate(transform(codebooks))]
    return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def usable(vector: str) -> Column:
    """Whether a vector has components, and none of them is NULL, infinite or not a number."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray | None:
    """Codebooks of usable ``id, vector`` rows: the first vectors by id, moved ``rounds`` times to the mean of their parts.

    Only these first vectors and, per round, the sums of each entry reach the
    driver; their size does not depend on the number of vectors.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return None
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"{length} components cannot be cut into {parts} equal parts")
    alike = [row.vector for row in first if len(row.vector) == length]
    start = integers(pa.array(alike, pa.list_(pa.float64())), scale, length)
    books = start.reshape(len(alike), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        books = moved(vectors.where(F.size("vector") == length), books, scale)
    return books


def moved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with every entry replaced by the mean of the parts nearest to it, rounded down."""
    length = books.shape[0] * books.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, object), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            rows = integers(batch.column(0), scale, length)
            codes, _ = assign(rows, books)
            for p, part in enumerate(np.split(rows, len(books), axis=1)):
                total = np.zeros(books.shape[1:], rows.dtype)
                np.add.at(total, codes[:, p], part)
                sums[p] += total
                counts[p] += np.bincount(codes[:, p], minlength=books.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry], pa.int64()),
             pa.array([[Decimal(int(x)) for x in s] for s in sums[part, entry]], SUMS)],
            ["part", "entry", "n", "sums"])

    summed = (vectors.select("vector").mapInArrow(add, "part int, entry int, n long, sums array<decimal(38,0)>")
              .select("part", "entry", "n", F.posexplode("sums").alias("at", "x"))
              .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("x").alias("x")))
    books = books.astype(object)
    for row in summed.collect():
        books[row.part, row.entry, row.at] = int(row.x) // row.n
    return books if np.abs(books).max() > PLAIN else books.astype(np.int64)


def vector_codes(vectors: DataFrame, books: np.ndarray, scale: int) -> DataFrame:
    """``id, label, code, error`` of usable rows: two hex digits per part, and the summed squared distances."""
    length = books.shape[0] * books.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assign(integers(batch.column("vector"), scale, length), books)
            digits = codes.astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"),
                 pa.array([digits[i:i + width] for i in range(0, len(digits), width)], pa.string()),
                 pa.array([int(e) for e in errors.sum(1)], pa.int64())], ["id", "label", "code", "error"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("id", "label")}
    return vectors.where(F.size("vector") == length).mapInArrow(
        encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Codes of all vectors of ``id, vector, label``, with the error summed per label and a digest of the codebooks.

    Returns ``id, code, error, label_error, codebooks_sha256``. Vectors that are
    NULL, empty, or hold a NULL or non-finite component are left out, and so are
    those whose length differs from that of the smallest id. NULL labels are summed
    together, repeated rows each count, and an id may be NULL. ``entries`` is 256 at most.
    """
    spark = vectors.sparkSession
    prepare(spark)
    ensure_checkpoint_dir(spark)
    kept = vectors.select("id", "vector", "label").where(usable("vector"))
    books = fit_codebooks(kept, parts, entries, rounds, scale)
    if books is None:
        return kept.selectExpr("id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    # One text per label, the empty one for NULL, so that all of them can be joined.
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = vector_codes(kept, books, scale).select("id", "code", "error", key.alias("label")).checkpoint()
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    return (salted_left_join(coded, sums, "label", ["id"])
            .select("id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, from 64 entries per part."""
    vectors = read_table(spark, folder, "embeddings").selectExpr("vec_id AS id", "embedding AS vector", "label")
    return compress(vectors).withColumnRenamed("id", "vec_id")

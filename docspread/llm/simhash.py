"""Near-duplicate groups by SimHash, with pigeonring filtering of candidates.

The 64 bits are cut into ``d + 1`` segments on a ring, for fingerprints that
may differ in ``d`` bits. Two such fingerprints have a segment from which
every chain of ``l`` consecutive segments differs in at most ``l - 1`` bits in
total. So the first segment agrees, the next differs in one bit at most, and
longer chains have their own budgets. The first two conditions are the join
key; the longer chains are checked on the joined pair before the full
distance. Only distinct fingerprints are compared, never copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.skew import salted_left_join
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .batches import by_piece, prepare

SEED = 42
BITS = 64
# One bit in each byte; byte sums stay exact over this many hashes.
BYTE_ONES = np.uint64(0x0101010101010101)
EXACT_ROWS = 255


def shingle_hashes(text: str, shingle: int) -> list[int]:
    """XXH64 of every run of ``shingle`` words, repeats included; of all words if there are fewer."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return []
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:].tolist())]


def majorities(hashes: list[list[int]]) -> np.ndarray:
    """One fingerprint per list of hashes: the bits set in over half of them; 0 for an empty list."""
    sizes = np.array([len(h) for h in hashes])
    result = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    sizes = sizes[full]
    flat = np.fromiter(chain.from_iterable(hashes), np.uint64, sizes.sum())
    chunks = -(-sizes // EXACT_ROWS)
    first = np.cumsum(chunks) - chunks
    within = np.arange(chunks.sum()) - np.repeat(first, chunks)
    starts = np.repeat(np.cumsum(sizes) - sizes, chunks) + within * EXACT_ROWS
    for bit in range(8):
        counts = np.add.reduceat((flat >> np.uint64(bit)) & BYTE_ONES, starts)
        per_byte = np.add.reduceat(counts.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        most = (2 * per_byte > sizes[:, None]).astype(np.uint64)
        result[full] |= (most << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(1).astype(np.uint64)
    return result


def fingerprint(spark: SparkSession, text: Column | str, shingle: int) -> Column:
    """The 64-bit SimHash of each whole text as a long; ASCII letters compare without case. No words: 0."""
    prepare(spark)

    def work(texts: list[str | None]) -> pa.Array:
        return pa.array(majorities([shingle_hashes(t or "", shingle) for t in texts]).view(np.int64))

    @F.arrow_udf("long")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from by_piece(work, pa.int64())(texts)

    return run(text)


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ``distance + 1`` ring segments, two at least."""
    n = max(distance, 1) + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


FOREST_NODES = 1_000_000


def spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on only links that connect something new in this task, so a dense group leaves one link per member."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        kept = []
        for src, dst in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = top(src), top(dst)
            if a != b:
                parent[max(a, b)] = min(a, b)
                kept.append((src, dst))
        if len(parent) > FOREST_NODES:
            parent.clear()
        yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], ["src", "dst"])


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """``(src, dst)`` of distinct fingerprints, in column ``print``, that differ in at most ``distance`` bits.

    A pair is repeated if it meets at several segments.
    Every fingerprint is listed under each segment and its successor. The
    other side also looks there with each set bit of the successor cleared;
    of two successors that differ in one bit, one finds the other this way.
    """
    ring = segments(distance)

    def part(value: str, i: int) -> str:
        first, width = ring[i % len(ring)]
        return f"(shiftrightunsigned({value}, {first}) & {(1 << width) - 1}L)"

    def key(i: int, successor: str) -> str:
        return f"({part('print', i)} << {ring[(i + 1) % len(ring)][1]}) | {successor}"

    def look_up(i: int) -> str:
        successor, width = part("print", i + 1), ring[(i + 1) % len(ring)][1]
        cleared = ", ".join(f"IF(({successor} & {1 << b}L) != 0, {successor} & ~{1 << b}L, NULL)" for b in range(width))
        return f"transform(array_compact(array({successor}, {cleared})), s -> struct({i} AS turn, {key(i, 's')} AS key))"

    turns = range(len(ring))
    listed = prints.selectExpr("print", "inline(array(" + ", ".join(
        f"struct({i} AS turn, {key(i, part('print', i + 1))} AS key)" for i in turns) + "))")
    looking = prints.selectExpr("print AS dst", f"inline(flatten(array({', '.join(map(look_up, turns))})))")
    differing = "(print ^ dst)"

    def viable(i: int) -> str:
        chains = [" + ".join(f"bit_count({part(differing, i + j)})" for j in range(n)) + f" <= {n - 1}"
                  for n in range(2, len(ring))]
        return f"turn = {i} AND " + " AND ".join(chains) if chains else f"turn = {i}"

    chain = reduce(lambda a, b: a | b, (F.expr(viable(i)) for i in turns))
    return (listed.join(looking, ["turn", "key"]).where(F.expr("print != dst") & chain)
            .where(f"bit_count({differing}) <= {distance}")
            .select(F.least("print", "dst").alias("src"), F.greatest("print", "dst").alias("dst")))


def near_duplicate_groups(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``(doc_id, print, component_id)``: documents linked, over any number of steps, by close fingerprints.

    ``component_id`` is the smallest ``doc_id`` of the group. Repeated rows
    stay repeated; rows without an id get their group's id, NULL if all lack one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    marked = docs.select("doc_id", fingerprint(spark, "text", shingle).alias("print")).checkpoint()
    least = marked.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    # Links are thinned in the tasks that find them: groups need a spanning forest, not all pairs.
    pairs = close_pairs(least.select("print"), distance).mapInArrow(spanning_links, "src long, dst long").checkpoint()
    linked = pairs.selectExpr("explode(array(src, dst)) AS node").distinct()
    groups = connected_components(spark, linked, pairs).withColumnRenamed("node", "print")
    # Few fingerprints have links: the least id of each group is found over those alone.
    grouped = groups.join(least, "print")
    least_of_group = grouped.groupBy("group_id").agg(F.min("least").alias("group_least"))
    joined = grouped.join(least_of_group, "group_id").select("print", "group_least")
    labels = least.join(joined, "print", "left").select(
        "print", F.coalesce("group_least", "least").alias("component_id"))
    return salted_left_join(marked, labels, "print", ["doc_id"]).select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, up to 4 differing bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

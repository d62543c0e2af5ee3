"""Arrow helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ..session import ship_package

PIECE_BYTES = 4 << 20
# Spark hands texts to Python in batches of at most this many rows and bytes, which bounds both sides' memory.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
                "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def prepare(spark: SparkSession) -> None:
    """Ship the package to the executors and bound the size of Arrow batches in this session."""
    ship_package(spark)
    for name, limit in BATCH_LIMITS.items():
        spark.conf.set(name, limit)


def release_memory() -> None:
    """Return what earlier tasks of this Python worker have freed to the system, where its C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def pieces(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a text array into slices of about ``max_bytes``; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def by_piece(work: Callable[[list[str | None]], pa.Array], kind: pa.DataType,
             max_bytes: int = PIECE_BYTES) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Body of an Arrow function that applies ``work`` to lists of whole texts of bounded total size."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            done = [work(part.to_pylist()).cast(kind) for part in pieces(texts, max_bytes)]
            yield pa.concat_arrays(done) if done else pa.array([], kind)
        release_memory()
    return run

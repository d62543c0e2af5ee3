"""Operators that stay balanced when one key holds a large share of the rows.

A single client entity or provider can account for a tenth or more of all
events. A plain window or equi-join on such a key sends all of its rows to
one task; these operators split the hot keys instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "seq",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group, by ``order``.

    The rows are range-partitioned on ``group + order``, so a large group is
    spread over several partitions instead of landing in one task. Each
    partition numbers its own slice; a small table of slice sizes (one row per
    group and partition) then gives every slice its offset. The partitioned
    rows are written once before they are read twice: partitioned anew, they
    could be cut at other places. ``order`` must make rows unique within a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or _partitions(df)
    keys = list(group) + list(order)
    sliced = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint()
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order)))
    sizes = local.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_slice", *group])
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_slice", "_local", "_offset"))


def hot_keys(df: DataFrame, key: str | Sequence[str], share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows; at most ``1 / share`` of them exist.

    One aggregation over ``df`` gives the rows per key (NULL keys included),
    written once to the checkpoint folder; the total is summed from those
    counts, so ``df`` itself is computed only once here.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    total = counts.agg(F.sum("rows")).first()[0] or 0
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return counts.where(present & (F.col("rows") >= F.lit(total * share))).select(*keys)


def salted(left: DataFrame, right: DataFrame, key: str | Sequence[str], salt_of: Sequence[str],
           salt_buckets: int = 32, hot_share: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """Both sides of a left join with a column ``_salt`` that splits keys holding a large share of ``left``.

    Keys holding at least ``hot_share`` of the left rows (at most
    ``1 / hot_share`` keys, so the list is broadcast) are salted: their left
    rows get a bucket from a hash of ``salt_of`` columns and their right rows
    are copied into every bucket. Left rows without a key match nothing and are
    spread over the buckets too. The hash keeps buckets stable when a lost task is recomputed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot = F.broadcast(hot_keys(left, keys, hot_share).withColumn("_hot", F.lit(True)))
    bucket = F.pmod(F.xxhash64(*salt_of), F.lit(salt_buckets)).cast("int")
    no_key = reduce(or_, (F.col(k).isNull() for k in keys))
    l2 = (left.join(hot, keys, "left")
          .withColumn("_salt", F.when(F.col("_hot") | no_key, bucket).otherwise(F.lit(0)))
          .drop("_hot"))
    r2 = (right.join(hot, keys, "left")
          .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                         .otherwise(F.array(F.lit(0)))))
          .drop("_hot"))
    return l2, r2


def salted_left_join(left: DataFrame, right: DataFrame, key: str | Sequence[str], salt_of: Sequence[str],
                     salt_buckets: int = 32, hot_share: float = 0.001) -> DataFrame:
    """``left.join(right, key, 'left')`` that splits hot keys (see ``salted``); rows and matches are the same."""
    keys = [key] if isinstance(key, str) else list(key)
    l2, r2 = salted(left, right, keys, salt_of, salt_buckets, hot_share)
    return l2.join(r2, [*keys, "_salt"], "left").drop("_salt")

"""Session settings the document jobs rely on, and where they keep state."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# A repeated key inside a document keeps its last value instead of failing.
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
# Maps built from entries keep the last value of a repeated key.
MAP_KEY_DEDUP = "spark.sql.mapKeyDedupPolicy"
CHECKPOINT_DIR = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Set the options every builder needs; they stay set while lazy results run."""
    spark.conf.set(DUPLICATE_KEYS, "true")
    spark.conf.set(MAP_KEY_DEDUP, "LAST_WIN")
    return spark


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI on the file system it belongs to (the cluster's default one if it names none)."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, marks and materialised tables.

    Uses the cluster's ``spark.checkpoint.dir``; when the session has none,
    falls back to a folder inside the SQL warehouse. A warehouse on the
    local disk of one machine is refused on a cluster, as executors could not
    read each other's files there.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return qualified(spark, root).rstrip("/")
    root = qualified(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_docspread_state")
    if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share; {root} is local to one machine")
    return root


def ship_package(spark: SparkSession) -> None:
    """Give the executors' Python workers this package, once per application."""
    sc = spark.sparkContext
    if getattr(sc, "_docspread_shipped", False):
        return
    package = Path(__file__).resolve().parent
    folder = os.path.realpath(tempfile.mkdtemp(prefix="docspread-"))
    sc.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))
    sc._docspread_shipped = True


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under ``state_root`` for one run of a job."""
    return f"{state_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the cluster's checkpoint folder.

    Keeps a folder already set on the context; otherwise uses
    ``spark.checkpoint.dir`` from the session, or a new folder under
    ``state_root`` when that is unset too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(CHECKPOINT_DIR, None) or fresh_location(spark, "checkpoints")
    sc.setCheckpointDir(root)
    return root

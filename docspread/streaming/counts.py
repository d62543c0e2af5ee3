"""Streaming counts that absorb late and repeated rows.

Both queries run as Structured Streaming jobs with their state in a
checkpoint folder, so a restarted query resumes from its last committed
micro-batch. Each micro-batch writes its updated groups to its own epoch
folder; a replayed epoch rewrites the same folder with the same rows, and
the current result is, per group, the row of the latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import get_string, parse
from ..session import configure, fresh_location
from ..sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Read one table of a folder as a stream of its Parquet files, whether it is one file or a folder of them."""
    path = table_path(base_dir, name)
    # As a pattern that only the table itself matches, the path may be a file; a plain path must be a folder.
    return (spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def _epoch_writer(out: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
    return write


def latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current rows of an epoch-folder result: per key, the row of the greatest epoch."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy(*keys).agg(F.max("_epoch").alias("_epoch"))
    return rows.join(latest, [*keys, "_epoch"]).drop("_epoch", "epoch")


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def event_daily_counts_query(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str):
    """Start the per type and event day count over a stream of event rows; returns the query."""
    configure(spark)
    rows = (stream.selectExpr("id", f"{parse('json')} AS doc")
            .selectExpr("id", f"{get_string('doc', ['eventType'])} AS event_type",
                        f"{get_string('doc', ['eventDate'])} AS event_date")
            .selectExpr("id", "event_type", "try_to_date(substring(event_date, 1, 10), 'yyyy-MM-dd') AS day")
            .where("event_type IS NOT NULL AND day IS NOT NULL").dropDuplicates(["id"]))
    counts = rows.groupBy("event_type", "day").agg(F.count(F.lit(1)).alias("events"))
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_epoch_writer(out)).trigger(availableNow=True).start())


def stream_event_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming count of distinct events per type and event day; late events update their day."""
    root = fresh_location(spark, "stream_event_daily_counts")
    run_to_end(event_daily_counts_query(spark, table_stream(spark, base_dir, "core_event"),
                                        f"{root}/out", f"{root}/checkpoint"))
    return latest_per_key(spark, f"{root}/out", ["event_type", "day"]).select("event_type", "day", "events")


def form_submission_counts_query(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str):
    """Start keeping the earliest submission of every uuid; returns the query. ``submission_counts`` reads ``out``."""
    configure(spark)
    rows = stream.where("uuid IS NOT NULL").selectExpr(
        "uuid", "struct(unix_micros(date_created) AS at, id, xform_id, "
        "date_from_unix_date(CAST(floor(unix_micros(date_created) / 86400000000) AS INT)) AS day) AS submission")
    earliest = rows.groupBy("uuid").agg(F.min("submission").alias("earliest"))
    return (earliest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_epoch_writer(out)).trigger(availableNow=True).start())


def submission_counts(spark: SparkSession, out: str) -> DataFrame:
    """Submissions per form and UTC day of receipt; a uuid counts where its earliest submission falls."""
    earliest = spark.read.parquet(out).groupBy("uuid").agg(F.min("earliest").alias("first"))
    return (earliest.select("first.*").where("xform_id IS NOT NULL").groupBy("xform_id", "day")
            .agg(F.count(F.lit(1)).alias("submissions")))


def stream_form_submission_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming count of submissions per form and UTC day of receipt, re-deliveries counted once."""
    root = fresh_location(spark, "stream_form_submission_counts")
    run_to_end(form_submission_counts_query(spark, table_stream(spark, base_dir, "logger_instance"),
                                            f"{root}/out", f"{root}/checkpoint"))
    return submission_counts(spark, f"{root}/out")

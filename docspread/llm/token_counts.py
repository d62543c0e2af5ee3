"""Token counts of texts, remembered by what the texts say.

A cache table holds one count per digest of a text's content and digest of the
vocabulary. Counting joins the texts' digests to it, encodes one text of every
content that it lacks, and appends those counts, so copies and
texts counted in earlier runs cost a digest and a join.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import salted_left_join
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources.tables import read_table
from .batches import pieces, prepare
from .words import words_of

# At most this many 32-byte digests of new contents are broadcast.
BROADCAST_DIGESTS = 100_000
COUNTED = pa.schema([("content", pa.binary()), ("n_tokens", pa.int64())])
STORED = "content binary, n_tokens long, tokenizer string"


def folded(text: Column) -> Column:
    """``text`` with single spaces, and in lower case if it is all ASCII without special tokens.

    A vocabulary that lower-cases texts and drops white space gives texts
    that are equal after this the same tokens. Other letters are left alone, as
    changing their case can change how accents combine.
    """
    spaced = F.trim(F.regexp_replace(text, "[\\t-\\r ]+", " "))
    plain = (F.octet_length(text) == F.char_length(text)) & ~F.contains(text, F.lit("<|"))
    return F.when(plain, F.lower(spaced)).otherwise(spaced)


def read_cache(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``content, n_tokens`` of one vocabulary; runs that overlapped may have stored a content twice."""
    try:
        stored = spark.read.schema(STORED).parquet(cache)
    except AnalysisException:
        stored = spark.createDataFrame([], STORED)
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, vocabulary: str, cache: str,
                 normalise: Callable[[Column], Column] = folded) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text; a NULL text counts as empty.

    ``vocabulary`` is the path of a ``tokenizers`` file whose tokens never span
    white space, ``cache`` a folder that all executors share, made if
    it does not exist. Texts with the same ``normalise`` result must have the same
    tokens. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    prepare(spark)
    ensure_checkpoint_dir(spark)
    with open(vocabulary, encoding="utf-8") as file:
        text = file.read()
    spec, tokenizer = spark.sparkContext.broadcast(text), sha256(text.encode()).hexdigest()
    whole = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", whole.alias("text")).withColumn(
        "content", F.unhex(F.sha2(normalise(F.col("text")).cast("binary"), 256)))
    rows = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content").checkpoint()
    new = rows.select("content").distinct().join(read_cache(spark, cache, tokenizer), "content", "left_anti").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(spec.value)
        for batch in batches:
            counts = [len(words.encode(t)) // words.width for part in pieces(batch.column("text")) for t in part.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], schema=COUNTED)

    n_new = new.count()
    if n_new:
        if n_new <= BROADCAST_DIGESTS:
            texts = texts.join(F.broadcast(new), "content", "left_semi")
        # Copies are dropped before the shuffle, so a text with many of them moves once per task.
        one_each = texts.groupBy("content").agg(F.any_value("text").alias("text"))
        if n_new > BROADCAST_DIGESTS:
            one_each = one_each.join(new, "content", "left_semi")
        (one_each.mapInArrow(count, "content binary, n_tokens long").withColumn("tokenizer", F.lit(tokenizer))
         .write.mode("append").partitionBy("tokenizer").parquet(cache))
    counted = salted_left_join(rows, read_cache(spark, cache, tokenizer), "content", ["doc_id"])
    return counted.select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizers`` is the folder of vocabulary files, by default that of the
    environment variable TOKENIZER_DIR. Without ``cache`` a new one is made for this run.
    """
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    counts = token_counts(read_table(spark, folder, "documents"), f"{where}/word_bpe_49k.json",
                          cache or fresh_location(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

"""URL filter: rules for hosts and paths first, then boosted trees over the URL's wording.

The trees learn from the URLs that the rules decide, from length, depth,
digits, entropy, parameters and how often a host's suffix was blocked.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import salted_left_join
from ..session import fresh_location
from ..sources.tables import read_table

# Host and path start -> verdict; a host stands for its subdomains too.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Domains with at least this share of the pages get their rates from a broadcast, so that none gathers in one task.
HOT_SHARE = 0.001
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ENTROPY = """aggregate(array_distinct(split(url, '')), 0D, (sum, c) -> sum
    - (length(url) - length(replace(url, c, ''))) / greatest(length(url), 1)
    * log2((length(url) - length(replace(url, c, ''))) / greatest(length(url), 1)))"""
FEATURES = {
    "url_length": "length(url)",
    "depth": "length(path) - length(replace(path, '/', ''))",
    "labels": "size(split(host, '[.]'))",
    "digit_ratio": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "hyphens": "length(url) - length(replace(url, '-', ''))",
    "parameters": "length(url) - length(translate(url, '?&', ''))",
    "entropy": f"coalesce({ENTROPY}, 0D)",
}


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host``, with A-Z in lower case, and ``path``; both empty for a NULL URL or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract("url", PARTS, i), F.lit("")) for i in (1, 2))
    return pages.withColumns({"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path})


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``; NULL if none does."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fitting.append(F.when(fits & F.col("path").startswith(slash + path), rule))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def domain_of(host: Column | str) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def for_rates() -> Column:
    """Whether the rates that the trees learn with count a URL; they learn from the other half, whose labels those rates lack."""
    return F.pmod(F.xxhash64("url"), F.lit(2)) == 0


def suffix_rates(pages: DataFrame) -> tuple[DataFrame, float, int]:
    """Stored block rates of every domain and of its last label, the rate of all pages, and how many labelled ones are for the trees.

    ``scoring`` holds the rates over all labelled pages, ``learning`` those over one half. Each
    rate counts one more page of the usual rate, so suffixes without labelled pages have that.
    """
    spark, path = pages.sparkSession, fresh_location(pages.sparkSession, "url_suffixes")
    half = F.when(for_rates(), F.col("blocked"))
    pages.groupBy(domain_of("host").alias("domain")).agg(
        F.count(F.lit(1)).alias("pages"), F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("b"),
        F.count(half).alias("n_half"), F.coalesce(F.sum(half), F.lit(0)).alias("b_half")).write.parquet(f"{path}/counts")
    domains = spark.read.parquet(f"{path}/counts").withColumn("label", F.substring_index("domain", ".", -1))
    total, labelled, blocked, counted = domains.agg(F.sum("pages"), F.sum("n"), F.sum("b"), F.sum("n_half")).first()
    usual = (blocked or 0) / max(labelled or 0, 1)
    sums = {name: F.sum(name) for name in ("n", "b", "n_half", "b_half")}
    labels = domains.groupBy("label").agg(*(total_of.alias(f"label_{name}") for name, total_of in sums.items()))

    def rates(part: str) -> Column:
        last, own = ((F.col(f"{of}b{part}") + usual) / (F.col(f"{of}n{part}") + 1) for of in ("label_", ""))
        return F.struct(last.alias("suffix1"), F.when(F.col("domain") == F.col("label"), last).otherwise(own).alias("suffix2"))

    salted_left_join(domains, labels, "label", ["domain"]).select(
        "domain", F.struct(rates("").alias("scoring"), rates("_half").alias("learning")).alias("rates"),
        (F.col("pages") >= HOT_SHARE * (total or 0)).alias("hot")).write.parquet(f"{path}/rates")
    return spark.read.parquet(f"{path}/rates"), usual, (labelled or 0) - (counted or 0)


class UrlModel:
    """Trees and the block rates of host suffixes."""

    def __init__(self, rates: DataFrame, usual: float, trees: PipelineModel | None):
        self.rates, self.usual, self.trees = rates, usual, trees

    def with_rates(self, pages: DataFrame, use: str) -> DataFrame:
        """Add ``suffix1`` and ``suffix2``; pages of hot domains are spread over the tasks of the join for the others."""
        hot = F.broadcast(self.rates.where("hot").select("domain", F.col("rates")[use].alias("hot_rates")))
        rest = self.rates.where("NOT hot").select("domain", F.lit(-1).alias("spread"), F.col("rates")[use].alias("rates"))
        spread = F.when(F.col("hot_rates").isNull(), -1).otherwise(F.pmod(F.hash("page_id", "url"), F.lit(1 << 20)))
        found = (pages.withColumn("domain", domain_of("host")).join(hot, "domain", "left").withColumn("spread", spread)
                 .join(rest, ["domain", "spread"], "left"))
        return found.select(*pages.columns, *(
            F.coalesce(F.col("hot_rates")[n], F.col("rates")[n], F.lit(self.usual)).alias(n) for n in ("suffix1", "suffix2")))

    def features(self, pages: DataFrame, use: str = "scoring") -> DataFrame:
        url = self.with_rates(pages, use).withColumn("url", F.coalesce("url", F.lit("")))
        return url.select("*", *(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()))

    def verdict(self, pages: DataFrame) -> DataFrame:
        """Add ``judged``: block or allow, for every row of ``page_id, url, host, path``."""
        if self.trees is None:
            return pages.withColumn("judged", F.lit("block" if self.usual > 0.5 else "allow"))
        judged = self.trees.transform(self.features(pages).withColumnRenamed("url", "url_text"))
        return judged.withColumn("judged", F.when(F.col("prediction") == 1, "block").otherwise("allow"))


def fit_urls(pages: DataFrame, max_rows: int = 20_000) -> UrlModel:
    """Learn from rows of ``page_id, url, host, path, blocked`` (0, 1 or, without a label, NULL).

    Trees see at most ``max_rows`` labelled URLs of one half, in the order of a hash, with
    block rates from the other half, so that no rate gives a URL's own label away. The rates used
    for scoring cover all rows and all host suffixes. With one label only, that is the
    verdict; with no URL in the trees' half, the usual verdict is.
    """
    rates, usual, learnable = suffix_rates(pages)
    model = UrlModel(rates, usual, None)
    if 0 < usual < 1 and learnable:
        sample = pages.where(F.col("blocked").isNotNull() & ~for_rates()).orderBy(F.xxhash64("page_id", "url"), "page_id", "url").limit(max_rows)
        columns = [*FEATURES, "suffix1", "suffix2"]
        steps = [VectorAssembler(inputCols=columns, outputCol="features"),
                 GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=3, seed=1)]
        model.trees = Pipeline(stages=steps).fit(model.features(sample, "learning").select(*columns, F.col("blocked").cast("double")))
    return model


def judge(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page; pages that no rule fits are judged by the trees."""
    ruled = with_parts(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    decided = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()))
    model = fit_urls(ruled.withColumn("blocked", (decided == "block").cast("int")))
    return model.verdict(ruled).select("page_id", "host", "path", "rule", F.coalesce(decided, "judged").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(read_table(spark, folder, "pages"))

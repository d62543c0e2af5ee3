"""Document tables: fixed regular columns plus one JSON text column.

A ``DocumentSource`` describes where the rows come from and which row of each
key counts, and renders that as SQL text. Views built on it are SQL text too,
so a published view re-reads its source on every query and shows rows added
after it was published.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ..functions.json import parse, quote_ident, quote_str
from ..session import configure

# Name of the parsed document column inside generated SQL.
PARSED = "_doc"

_frame_ids = itertools.count(1)


def parquet_relation(path: str) -> str:
    """A SQL relation reading a Parquet file or folder by path."""
    return f"parquet.{quote_ident(path)}"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def frame_relation(df: DataFrame, prefix: str = "docspread_input") -> str:
    """Register a DataFrame under a fresh temporary name so SQL can read it."""
    name = f"{prefix}_{next(_frame_ids)}"
    df.createOrReplaceTempView(name)
    return quote_ident(name)


@dataclass(frozen=True)
class DocumentSource:
    """Rows of a document table as SQL.

    ``rows``: ``"all"`` keeps every row; ``"distinct"`` drops exact copies;
    ``"latest"`` keeps, per ``key``, the row with the greatest ``version``.
    ``spread_to`` deals the rows out to that many tasks before they are parsed,
    those of one ``spread_by`` value to the same task;
    it suits a few large files that cannot be split, and costs a shuffle.
    """

    relation: str
    regular: tuple[str, ...]
    doc: str
    rows: str = "all"
    key: str | None = None
    version: str | None = None
    spread_to: int | None = None
    spread_by: str | None = None

    def with_relation(self, relation: str) -> DocumentSource:
        return replace(self, relation=relation)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.regular + ((self.doc,) if self.doc not in self.regular else ())

    def rows_sql(self) -> str:
        cols = ", ".join(quote_ident(c) for c in self.columns)
        if self.rows == "all":
            by = f", {quote_ident(self.spread_by)}" if self.spread_by else ""
            hint = f"/*+ REPARTITION({self.spread_to}{by}) */ " if self.spread_to else ""
            return f"SELECT {hint}{cols} FROM {self.relation}"
        if self.rows == "distinct":
            return f"SELECT DISTINCT {cols} FROM {self.relation}"
        if self.rows == "latest":
            # Each column is picked on its own (rows sharing a key and version
            # are identical), so a query reading a few columns prunes the rest.
            version = quote_ident(self.version)
            picked = ", ".join(quote_ident(c) if c == self.key else f"max_by({quote_ident(c)}, {version}) AS {quote_ident(c)}"
                               for c in self.columns)
            return f"SELECT {picked} FROM {self.relation} GROUP BY {quote_ident(self.key)}"
        raise ValueError(f"unknown row selection {self.rows!r}")

    def parsed_sql(self) -> str:
        """The selected rows plus the parsed document as VARIANT column ``_doc``."""
        cols = ", ".join(quote_ident(c) for c in self.columns)
        return f"SELECT {cols}, {parse(quote_ident(self.doc))} AS {PARSED} FROM ({self.rows_sql()}) rows"

    def values_frame(self, spark: SparkSession, exprs: list[tuple[str, str]]) -> DataFrame:
        """Only the named SQL values (over ``_doc`` and the regular columns) of every kept row.

        The values are derived before rows are de-duplicated or the latest
        row per key is picked, so that step shuffles these values instead of
        whole documents. Kept rows sharing a key are identical by the table's
        promise, so picking among their values picks the same values.
        """
        configure(spark)
        raw = replace(self, rows="all")
        if self.rows == "latest":
            # Each value is picked on its own: rows sharing a key and version are identical.
            version = quote_ident(self.version)
            picked = ", ".join(f"max_by({quote_ident('_v_' + n)}, {version}) AS {quote_ident(n)}" for n, _ in exprs)
            values = ", ".join(f"{e} AS {quote_ident('_v_' + n)}" for n, e in exprs)
            sql = (f"SELECT {picked} FROM (SELECT {quote_ident(self.key)} AS _key, {version}, {values} "
                   f"FROM ({raw.parsed_sql()}) p) v GROUP BY _key")
        else:
            distinct = "DISTINCT " if self.rows == "distinct" else ""
            select = ", ".join(f"{e} AS {quote_ident(n)}" for n, e in exprs)
            sql = f"SELECT {distinct}{select} FROM ({raw.parsed_sql()}) p"
        return spark.sql(sql)

    def rows_frame(self, spark: SparkSession) -> DataFrame:
        configure(spark)
        return spark.sql(self.rows_sql())

    def parsed_frame(self, spark: SparkSession) -> DataFrame:
        configure(spark)
        return spark.sql(self.parsed_sql())


# Document text that one task gets where copies are brought together.
TASK_BYTES = 32 << 20


def copies_together(spark: SparkSession, source: DocumentSource) -> DocumentSource:
    """All rows of ``source``, those of one id in the same task.

    Copies can then be dropped after parsing without another shuffle. The number of tasks follows
    the size of the documents, so what one task sorts depends neither on file sizes nor on settings.
    """
    size = spark.sql(f"SELECT sum(octet_length({quote_ident(source.doc)})) FROM {source.relation}").first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, 1 + size // TASK_BYTES)
    return replace(source, rows="all", spread_to=tasks, spread_by="id")


# Regular columns of the tables the presets read, in output order.
COMMUNITY_REGULAR = ("id", "date_deleted", "server_version")
RESOURCE_REGULAR = (
    "pid", "partition_date", "partition_id", "res_deleted_at", "res_version", "has_tags",
    "res_published", "res_updated", "res_encoding", "res_text", "res_id", "res_type", "res_ver",
)
SUBMISSION_REGULAR = (
    "id", "xml", "date_created", "date_modified", "deleted_at", "status", "uuid", "geom",
    "survey_type_id", "user_id", "xform_id", "xml_hash", "validation_status",
    "is_synced_with_mongo", "posted_to_kpi",
)


def client_source(base_dir: str) -> DocumentSource:
    """Current client records: the latest ``server_version`` of each client row id."""
    return DocumentSource(parquet_relation(table_path(base_dir, "core_client")), COMMUNITY_REGULAR, "json",
                          rows="latest", key="id", version="server_version")


def raw_client_source(base_dir: str) -> DocumentSource:
    """Every stored client row: all versions, copies included."""
    return DocumentSource(parquet_relation(table_path(base_dir, "core_client")), COMMUNITY_REGULAR, "json")


def event_source(base_dir: str) -> DocumentSource:
    """Service events; rows sharing an id are copies, so exact copies are dropped."""
    return DocumentSource(parquet_relation(table_path(base_dir, "core_event")), COMMUNITY_REGULAR, "json",
                          rows="distinct")


def raw_event_source(base_dir: str) -> DocumentSource:
    """Every stored event row, copies included; jobs drop copies after projecting."""
    return DocumentSource(parquet_relation(table_path(base_dir, "core_event")), COMMUNITY_REGULAR, "json")


def resource_source(base_dir: str) -> DocumentSource:
    """Every stored version of every clinical resource, deleted ones included."""
    return DocumentSource(parquet_relation(table_path(base_dir, "hfj_res_ver")), RESOURCE_REGULAR, "res_text_vc")


def submission_source(base_dir: str) -> DocumentSource:
    """Every survey form submission, deleted and re-delivered ones included."""
    return DocumentSource(parquet_relation(table_path(base_dir, "logger_instance")), SUBMISSION_REGULAR, "json")


def forced_id_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client-assigned resource ids."""
    return read_table(spark, base_dir, "hfj_forced_id")

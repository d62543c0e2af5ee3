"""Row filters and projections over a parsed document column.

``doc`` always names a VARIANT column made by ``parse_documents``; every
output column is text (strings unquoted, other JSON as compact text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import get, get_text, parse, quote_ident


def parse_documents(df: DataFrame, text: str, on_error: str = "raise", name: str = "_doc") -> DataFrame:
    """Add ``name``: the JSON text column parsed to VARIANT.

    ``on_error='raise'`` fails on malformed text; ``'null'`` turns it into NULL.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    return df.withColumn(name, F.expr(parse(quote_ident(text), strict=on_error == "raise")))


def filter_by_column(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose discriminator column equals ``value``."""
    return df.where(F.col(quote_ident(column)) == F.lit(value))


def filter_by_json_key(df: DataFrame, doc: str, key: str, value: str) -> DataFrame:
    """Rows where the text of top-level ``key`` equals ``value``."""
    return df.where(F.expr(get_text(quote_ident(doc), [key])) == F.lit(value))


def extract_keys(df: DataFrame, doc: str, keys: Sequence[str]) -> DataFrame:
    """One text column per top-level key, named after the key."""
    return df.select("*", *[F.expr(get_text(quote_ident(doc), [k])).alias(k) for k in keys])


def extract_nested_keys(df: DataFrame, doc: str, parent: str, keys: Sequence[str]) -> DataFrame:
    """One text column ``parent.key`` per key of a sub-object; a column named ``parent`` is dropped."""
    out = df.drop(parent) if parent in df.columns else df
    return out.select("*", *[F.expr(get_text(quote_ident(doc), [parent, k])).alias(f"{parent}.{k}") for k in keys])


def extract_paths(df: DataFrame, doc: str, paths: Sequence[Sequence[str]], prefix: str) -> DataFrame:
    """One text column ``prefix.a.b.c`` per key path; a path crossing a non-object gives NULL."""
    return df.select("*", *[F.expr(get_text(quote_ident(doc), list(p))).alias(".".join([prefix, *p])) for p in paths])


def extract_record(df: DataFrame, doc: str, parent: str, fields: Sequence[str]) -> DataFrame:
    """A fixed list of fields of a sub-object as text columns; other fields are ignored and rows stay."""
    return df.select("*", *[F.expr(get_text(quote_ident(doc), [parent, f])).alias(f) for f in fields])


def decode_embedded_object(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: a JSON string value (VARIANT ``column``) that holds an object, as a map; else NULL."""
    return df.withColumn(name, F.expr(S.embedded_object(quote_ident(column))))


def decode_embedded_array(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: a JSON string holding an array of objects or of strings encoding objects, as maps."""
    return df.withColumn(name, F.expr(S.embedded_object_list(quote_ident(column))))


def value_at(df: DataFrame, doc: str, path: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the VARIANT at a key path, for the decoders above."""
    return df.withColumn(name, F.expr(get(quote_ident(doc), list(path))))

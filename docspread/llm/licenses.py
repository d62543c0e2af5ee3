"""Recognise texts that are a known licence, whatever their case, punctuation or copyright line."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence; the first is replaced by the second.
SPELLINGS = [("https", "http"), ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sub license", "sublicense"),
             ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("fulfil", "fulfill"), ("honour", "honor"),
             ("judgement", "judgment"), ("merchantibility", "merchantability"), ("modelled", "modeled"),
             ("non infringement", "noninfringement"), ("organisation", "organization"), ("per cent", "percent"),
             ("recognised", "recognized"), ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
             ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders")]
# The first line, if it names a licence; a short name in brackets or a version may follow.
TITLE = (r"\A\W*[\w ,.\"'/()-]{0,60}\blicen[sc]e\b(\s*\([\w .-]{1,40}\))?"
         r"([\s,(]*(version\s*|v\.?\s*)?\d+(\.\d+)*\b(,[ \w]{0,20}(,? \d{4}))?)?[^\w\n]*(?=\n)")
# A bare (c) can also number a clause, so it needs a year or a name to fill in after it.
COPYRIGHT_LINE = r"(?m)^\W*(copyright\s+(\(c\)|©|\d{4}|[<\[{])|\(c\)\s*(copyright|\d{4}|[<\[{])|©|all rights reserved\W*$).*$"
# Above the licence's own words, a copyright line needs no year.
LEADING_COPYRIGHT = r"\A(?:\W*(?:copyright\b|(?<=\()c\)).*(?:\n|\z))++"
# Numbers and signs of list items, which differ between copies of a licence.
ITEM_NUMBER = r"(?<![\w.])\d{1,2}[.)](?=\s)"
# Copies often stop at this line or just before it.
TERMS = r"^((.*?) end of terms and conditions)\b"
# Names that each project fills in.
HOLDERS = [(r" neither the names? of .{1,100}? nor the names? of (its|their|any) contributors ",
            " neither the name of the copyright holder nor the names of its contributors "),
           (r" software is provided by .{1,100}? as is ", " software is provided by the copyright holders and contributors as is "),
           (r" in no event shall .{1,100}? be liable ", " in no event shall the copyright holder be liable ")]


def canonical(text: Column) -> Column:
    """Words of a licence text alone: no title, copyright lines, holders, case, punctuation or variant spellings."""
    out = F.lower(F.coalesce(text, F.lit("")))
    for pattern in (TITLE, COPYRIGHT_LINE, LEADING_COPYRIGHT, ITEM_NUMBER):
        out = F.regexp_replace(out, pattern, "")
    out = F.concat(F.lit(" "), F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in SPELLINGS:
        out = F.replace(out, F.lit(f" {variant} "), F.lit(f" {usual} "))
    for pattern, usual in HOLDERS:
        out = F.regexp_replace(out, pattern, usual)
    return F.trim(out)


def match_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256, license_id)`` of every document; ``license_id`` is NULL unless its whole text is one.

    ``licenses`` has ``license_id`` and ``text``; of licences with equal
    canonical texts, the first by name counts. Guidance on applying a licence, after
    the end of its terms, may be missing. NULL and empty texts match none.
    """
    words = licenses.select("license_id", canonical(F.col("text")).alias("words"))
    copies = F.array("words", *(F.regexp_extract("words", TERMS, part) for part in (1, 2)))
    known = (words.select("license_id", F.explode(copies).alias("words")).where("words != ''")
             .groupBy(F.sha2("words", 256).alias("text_sha256")).agg(F.min("license_id").alias("license_id")))
    return (docs.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("text_sha256"))
            .join(known, "text_sha256", "left").select("doc_id", "text_sha256", "license_id"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts that come with this package: one row each, few enough to broadcast."""
    files = sorted((Path(__file__).parent / "known_licenses").glob("*.txt"))
    rows = F.array(*(F.struct(F.lit(f.stem).alias("license_id"), F.lit(f.read_text()).alias("text")) for f in files))
    return F.broadcast(spark.range(1).select(F.inline(rows)))

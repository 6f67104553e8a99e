"""Boilerplate lines by their frequency within a site.

The pages of a site that hold a line, divided by all its pages, tell whether the line is furniture
of the site or text of the page; lines above a given share are dropped from all of them. Edited
copies of a page don't count, so the text of a much copied page is not taken for furniture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionary.llm.columns import WORD, unused, words
from versionary.session import materialize

#: A line on more than this share of a site's pages is boilerplate ...
MAX_SHARE = 0.05
#: ... if it stands on at least so many of them; a small site has no reliable shares.
MIN_PAGES = 5
#: Words that are compared at once to tell whether pages are copies.
WINDOW = 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\v")))


def _frequent(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """The lines on more than ``max_share`` of a host's pages: ``(host, known)``, lines as an array."""
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    counts = (pages.select("host", F.explode(F.array_distinct("lines.key")).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    frequent = counts.join(totals.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
    return frequent.where(F.col("n") > max_share * F.col("total")).groupBy("host").agg(F.collect_list("line").alias("known"))


def _copies(pages: DataFrame, texts: DataFrame, frequent: DataFrame, min_pages: int) -> DataFrame:
    """The ``page`` of all edited copies of other pages.

    Such a page has at least a quarter of its text in frequent lines, as a page with a large menu has too.
    But the rest of a copy is next to nothing, or words that ``min_pages`` pages have in the same order.
    """
    known = frequent.withColumnRenamed("host", "of")
    size = lambda lines: F.aggregate(lines, F.lit(0), lambda n, line: n + line["size"])
    sized = pages.join(known, F.col("host").eqNullSafe(F.col("of"))).select("page", "known", size(F.col("lines")).alias("size"), size(
        F.filter("lines", lambda line: F.array_contains("known", line["key"]))).alias("held"))
    rest = sized.where("4 * held >= size AND 10 * held < 9 * size").join(texts, "page").select("page", "host", words(F.array_join(
        F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("known", _line_key(line))), " ")).alias("rest"))
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.size("rest") - WINDOW + 1, F.lit(1))),
                          lambda at: F.xxhash64("host", F.slice("rest", at, F.lit(WINDOW))))
    found = materialize(rest.select("page", F.explode(F.array_distinct(windows)).alias("window")))
    common = found.groupBy("window").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).select("window", F.lit(1).alias("common"))
    alike = (found.join(common, "window", "left").groupBy("page").agg(F.count("common").alias("n"), F.count("*").alias("all"))
             .where("2 * n >= all").select("page"))
    return alike.unionByName(sized.where("10 * held >= 9 * size").select("page"))


def boilerplate(pages: DataFrame, host_col: str, text_col: str = "text",
                max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Boilerplate lines of each host: ``(host, lines)``, lines as 64-bit hashes.

    Exact copies of a page within a host count once, edited ones and pages of little but
    frequent lines not at all, neither for a line nor for the host.

    A host's array is bounded by the mean number of lines of its pages divided by ``max_share``.
    Blank lines never count. A null host is a host of its own.
    """
    text, host = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col(host_col)
    texts = pages.select(host.alias("host"), F.xxhash64(host, text).alias("page"), text.alias("text"))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
                        lambda line: F.struct(_line_key(line).alias("key"), F.octet_length(line).alias("size")))
    distinct = materialize(texts.select("host", "page", lines.alias("lines")).groupBy("host", "page").agg(F.first("lines").alias("lines")))
    frequent = materialize(_frequent(distinct, max_share, min_pages))
    copies = materialize(_copies(distinct, texts.dropDuplicates(["page"]), frequent, min_pages))
    return _frequent(distinct.join(copies, "page", "left_anti"), max_share, min_pages).withColumnRenamed("known", "lines")


def drop_boilerplate(pages: DataFrame, host_col: str, text_col: str = "text", dropped_col: str | None = None,
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines taken out of their texts; every row stays.

    ``dropped_col`` names a column to add with the number of lines dropped. A null text stays
    null, and a text made of boilerplate only becomes empty.
    """
    host, known, split = (unused(pages, n) for n in ("_host", "_known", "_split"))
    found = materialize(boilerplate(pages, host_col, text_col, max_share, min_pages))
    found = found.select(F.col("host").alias(host), F.col("lines").alias(known))
    joined = pages.join(found, F.col(host_col).eqNullSafe(F.col(host)), "left")
    lines = joined.withColumn(split, F.split(F.col(text_col).cast("string"), "\n"))
    kept = F.when(F.col(known).isNull(), F.col(split)).otherwise(
        F.filter(split, lambda line: ~(line.rlike(WORD) & F.array_contains(F.col(known), _line_key(line)))))
    out = lines.withColumn(known, kept)
    if dropped_col:
        out = out.withColumn(dropped_col, F.coalesce(F.size(split) - F.size(known), F.lit(0)).cast("long"))
    columns = [*pages.columns, *([dropped_col] if dropped_col and dropped_col not in pages.columns else [])]
    return out.withColumn(text_col, F.array_join(known, "\n")).select(*[F.col(f"`{c}`") for c in columns])

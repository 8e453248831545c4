"""Boilerplate lines, found by how many of a site's pages carry them.

A line that a site repeats on more than ``MAX_SHARE`` of its pages is part of
the site, not of the page. Copies and near copies of a page, as SimHash groups
them, count as one page: what only they share is their own text. Lines are compared by hash after trimming and
joining white space. The repeated lines of a site are few by definition (a
page's lines divided by the share), so they travel to the site's documents as
one array and the texts are never taken apart into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recaudo.llm.simhash_groups import fingerprint_roots, fingerprints
from recaudo.session import materialize

MAX_SHARE = 0.01
MIN_PAGES = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(line, r"\s+", " ")))


def site_boilerplate(docs: DataFrame, site: Column, text_col: str = "text",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(site, pages, repeated)``: each site's boilerplate lines, as hashes.

    A line counts once per page, and near copies within a site are one page.
    It is boilerplate on at least ``min_pages`` pages that make up more than
    ``max_share`` of the site. White lines never are. Sites without such lines
    have no row.
    """
    blank = F.xxhash64(F.lit(""))
    lines = F.array_distinct(F.transform(_lines(F.col(text_col)), _line_hash))
    rows = docs.select(F.struct(site.alias("site"), lines.alias("lines")).alias("id"), F.col(text_col).alias("text"))
    hashed = materialize(fingerprints(rows, "id", "text").select("id.site", "id.lines", "fingerprint"), "page-lines")
    roots = fingerprint_roots(materialize(hashed.select("fingerprint").distinct(), "page-fingerprints"))
    grouped = hashed.join(roots, "fingerprint")
    counted = grouped.select("site", "root", F.explode("lines").alias("line")).where(F.col("line") != blank).distinct()
    counts = counted.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    pages = (grouped.select(F.col("site").alias("__site"), "root").distinct()
             .groupBy("__site").agg(F.count("*").alias("pages")))
    frequent = counts.join(pages, F.col("site").eqNullSafe(F.col("__site"))).where(
        F.col("n") > max_share * F.col("pages"))
    return frequent.groupBy("site", "pages").agg(F.collect_list("line").alias("repeated"))


def drop_boilerplate(docs: DataFrame, site: Column, text_col: str = "text",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with the boilerplate lines cut from ``text_col``.

    Other lines stay as they are, in order. A null text stays null, a text
    that was all boilerplate becomes empty. Documents without a site form one
    site. Rows are neither dropped nor merged, and the columns are those of
    ``docs``; ``n_dropped_lines`` can be had from ``with_dropped_lines``.
    """
    return _with_cut(docs, site, text_col, max_share, min_pages).select(*docs.columns)


def with_dropped_lines(docs: DataFrame, site: Column, text_col: str = "text",
                       max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """As ``drop_boilerplate``, with the number of lines cut from each text.

    A column ``n_dropped_lines`` of ``docs`` is replaced.
    """
    columns = [c for c in docs.columns if c != "n_dropped_lines"]
    return _with_cut(docs, site, text_col, max_share, min_pages).select(
        *columns, F.col("__n_cut").alias("n_dropped_lines"))


def _with_cut(docs: DataFrame, site: Column, text_col: str, max_share: float, min_pages: int) -> DataFrame:
    """``docs`` with its texts cut, and the number of lines cut as ``__n_cut``."""
    repeated = materialize(
        site_boilerplate(docs, site, text_col, max_share, min_pages).select(
            F.col("site").alias("__site"), F.col("repeated").alias("__repeated")), "site-boilerplate")
    joined = docs.join(repeated, site.eqNullSafe(F.col("__site")), "left")
    kept = F.filter(_lines(F.col(text_col)),
                    lambda line: ~F.coalesce(F.array_contains("__repeated", _line_hash(line)), F.lit(False)))
    n_cut = F.size(_lines(F.col(text_col))) - F.size("__kept")
    return joined.withColumn("__kept", kept).withColumn("__n_cut", n_cut).withColumn(
        text_col, F.when(F.col("__n_cut") > 0, F.array_join("__kept", "\n")).otherwise(F.col(text_col)))

"""Boilerplate lines of web pages: menus, notices and footers that a site repeats on its pages.

A line is boilerplate on a site when the share of the site's pages that contain it is large.
The same line may be content elsewhere, so nothing is compared across sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorpulse.functions.html import decode_entities
from sponsorpulse.sources.staging import staged

#: A line on more than this share of a site's pages is boilerplate ...
MAX_SHARE = 0.1
#: ... if at least so many pages contain it: a share means nothing on a site of two pages.
MIN_PAGES = 5
#: On smaller sites of at least so many pages, a line is boilerplate if all pages contain it.
SMALL_SITE = 3

#: Comments, scripts and styles, to the end of the page if never closed.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
#: Tags that do not end a line, and any tag.
INLINE = r"(?i)</?(?:a|abbr|b|cite|code|em|i|mark|q|s|small|span|strong|sub|sup|u)(?:\s[^>]*)?>"
TAG = r"<[A-Za-z/!?][^>]*(?:>|\z)|[\r\n]+"


def url_host(url: Column) -> Column:
    """The host of a URL in lower case; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def visible_lines(html: Column) -> Column:
    """The text lines a reader of the page sees, blank ones left out."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, INLINE, ""), TAG, "\n")
    text = F.translate(decode_entities(text), "\u00a0", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def boilerplate_lines(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, boilerplate): per site, the hashes of its boilerplate lines.

    A site's list has at most (lines of an average page) / max_share entries, however many pages
    the site has.  Lines are counted per task before they are shuffled, so a line on every page of
    a huge site arrives as one number per task.
    """
    totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    line = F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line")
    common = pages.select("host", line).groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min(min_pages, SMALL_SITE))
    return (
        common.join(totals, "host")
        .where((F.col("n") > F.col("host_pages") * max_share) & ((F.col("n") >= min_pages) | (F.col("n") == F.col("host_pages"))))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Per page: page_id, host, n_lines, n_dropped and text, the lines that are left.

    Every page gives a row: one without html has no lines, one without a host keeps all of them.
    On a site of less than ``min_pages`` pages, lines on all of them go if it has SMALL_SITE or more.
    Repeated rows count as separate pages.  An empty table gives an empty result.
    """
    lines = staged(
        pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), visible_lines(F.col(html_col)).alias("lines")),
        "lines",
    )
    # From a table, the lists are broadcast if small, else adaptive execution can split a huge site's pages.
    common = staged(boilerplate_lines(lines.where("host is not null"), max_share, min_pages), "boilerplate")
    known = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    left = F.filter("lines", lambda line: ~F.array_contains("known", F.xxhash64(line)))
    return (
        lines.join(common, "host", "left")
        .withColumn("known", known)
        .withColumn("left", left)
        .select(
            "page_id",
            "host",
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("left")).alias("n_dropped"),
            F.array_join("left", "\n").alias("text"),
        )
    )

"""Reading job-search result pages with regular expressions, JVM-side.

Pages are large (3 to 15 KB) and arrive by the million, so the text is never
handed to Python: comments, scripts and styles are blanked out, elements are
found by tag name and whole class token, and their text is cleaned with
built-in string functions.  The end of an element is found by counting the
tags of its name, so nesting may be of any depth and the work grows with the
page's length only.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element classes the job board uses: the result count in the page header and
# the title and company subtitle of each job card.
JOB_COUNT_CLASS = "results-context-header__job-count"
CARD_TITLE_CLASS = "base-search-card__title"
CARD_SUBTITLE_CLASS = "base-search-card__subtitle"

# Named character references: the usual ones, and all of HTML as a JSON object, which is looked
# into only for a name that is not among them.  Numeric references (&#NNN; and &#xHHH;) are decoded
# for any valid code point, others give U+FFFD.
USUAL_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": "\u00a0", "middot": "·", "copy": "©"}
ALL_ENTITIES = json.dumps({name[:-1]: char for name, char in html5.items() if name.endswith(";")})

# Comments, scripts and styles, whichever starts first; an unterminated one
# runs to the end of the page.
_HIDDEN = (
    r"(?is)<!--.*?(?:-->|$)"
    r"|<script\b[^>]*>.*?(?:</script\s*>|$)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|$)"
)


def visible_html(html: Column) -> Column:
    """The page with comments and script and style contents removed, in one pass."""
    return F.regexp_replace(html, F.lit(_HIDDEN), F.lit(""))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def element_pattern(tag: str, css_class: str | None) -> str:
    """Regex for the opening tag of ``tag`` elements whose class list holds ``css_class``, or of all of them.

    The class must be a whole token of the attribute value: other classes may
    surround it, either quote style may be used, and a class that merely starts
    with the name does not count.
    """
    t = re.escape(tag)
    if css_class is None:
        return rf"(?is)<{t}(?:[\s/][^>]*)?>"
    c = re.escape(css_class)
    value = (
        rf'(?:"(?:[^"]*\s)?{c}(?:\s[^"]*)?"'
        rf"|'(?:[^']*\s)?{c}(?:\s[^']*)?'"
        rf"|{c}(?=[\s/>]))"
    )
    return rf"(?is)<{t}\b[^>]*?\sclass\s*=\s*{value}[^>]*>"


def _up_to_closing_tag(rest: Column, tag: str) -> Column:
    """What lies before the tag that closes an element, given the page behind its opening tag; NULL if none does."""
    pieces = F.split(rest, "<")
    opens, closes = rf"(?i)^{re.escape(tag)}[\s/>]", rf"(?i)^/{re.escape(tag)}[\s>]"

    def count(state: Column, piece: Column) -> Column:
        change = F.when(state["at"] == 0, 0).when(piece.rlike(closes), -1).when(piece.rlike(opens), 1).otherwise(0)
        depth = F.when(state["depth"] == 0, 0).otherwise(state["depth"] + change)
        return F.struct(depth.alias("depth"), (state["at"] + 1).alias("at"), (state["inside"] + (depth > 0).cast("int")).alias("inside"))

    start = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("at"), F.lit(0).alias("inside"))
    before = lambda end: F.when(end["depth"] == 0, F.array_join(F.slice(pieces, F.lit(1), end["inside"]), "<"))
    return F.aggregate(pieces, start, count, before)


def element_inner_html(page: Column, tag: str, css_class: str | None) -> Column:
    """Array of the inner HTML of every matching element, in document order; unclosed ones are left out.

    Most elements hold none of their own name and end at the next closing tag.  Only for the others
    are tags counted, in all of the page that follows.
    """
    pattern, name = element_pattern(tag, css_class), re.escape(tag)
    tags = F.regexp_extract_all(page, F.lit(pattern), 0)

    def inner(sections: Column) -> Column:
        def element(section: Column, i: Column) -> Column:
            later = F.zip_with(F.slice(tags, i + 1, F.size(sections)), F.slice(sections, i + 2, F.size(sections)), lambda opening, text: F.concat(opening, text))
            whole = _up_to_closing_tag(F.concat(section, F.array_join(later, "")), tag)
            simple = lambda parts: F.when((F.size(parts) == 2) & ~parts[0].rlike(rf"(?i)<{name}[\s/>]"), parts[0]).otherwise(whole)
            return F.when(i > 0, once(F.split(section, rf"(?i)</{name}[\s>]", 2), simple))

        return F.array_compact(F.transform(sections, element))

    return once(F.split(page, pattern), inner)


def decode_entities(text: Column) -> Column:
    """Decode HTML character references (the named ones above and all numeric ones)."""
    return once(text, lambda t: F.when(F.instr(t, "&") > 0, _decoded(t)).otherwise(t))


def _decoded(text: Column) -> Column:
    pieces = F.regexp_extract_all(
        text, F.lit(r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[A-Za-z][A-Za-z0-9]*;|&|[^&]+"), 0
    )
    usual = F.create_map(*[F.lit(x) for item in USUAL_ENTITIES.items() for x in item])

    def one(p: Column) -> Column:
        inner = F.substring(p, F.lit(3), F.length(p) - F.lit(3))
        is_hex = F.lower(F.substring(p, 3, 1)) == F.lit("x")
        code = F.when(
            is_hex, F.conv(F.substring(inner, F.lit(2), F.length(inner)), 16, 10).try_cast("bigint")
        ).otherwise(inner.try_cast("bigint"))
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        as_char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(
            F.lit("\ufffd")
        )
        name = F.regexp_extract(p, r"^&([A-Za-z0-9]+);$", 1)
        found = F.coalesce(F.try_element_at(usual, name), F.call_function("get_json_object", F.lit(ALL_ENTITIES), F.concat(F.lit("$."), name)), p)
        return F.when(p.startswith("&#"), as_char).when(name != "", found).otherwise(p)

    return F.array_join(F.transform(pieces, one), "")


def element_text(inner_html: Column) -> Column:
    """Text of an element: inner tags removed, references decoded, outer whitespace trimmed."""
    no_tags = F.regexp_replace(inner_html, F.lit(r"<[^>]*>"), F.lit(""))
    return F.regexp_replace(decode_entities(no_tags), F.lit(r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"), F.lit(""))


def job_count_text(html: Column) -> Column:
    """Text of the first result-count element of a page; "0" when the page has none."""
    counts = once(visible_html(html), lambda page: element_inner_html(page, "span", JOB_COUNT_CLASS))
    return once(F.get(counts, 0), lambda inner: F.coalesce(element_text(inner), F.lit("0")))


def count_to_long(text: Column) -> Column:
    """Count text as a number: '+' and ',' removed, then all digits or NULL ("1,000+" is 1000)."""
    digits = F.translate(text, "+,", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def job_postings(html: Column) -> Column:
    """Array of (title, company) of the job cards that have both, in document order.

    The n-th title belongs to the n-th subtitle; the company is the text of the subtitle's first
    link, "" if it has none.
    """

    def paired(page: Column) -> Column:
        titles = element_inner_html(page, "h3", CARD_TITLE_CLASS)
        both = F.arrays_zip(titles.alias("title"), element_inner_html(page, "h4", CARD_SUBTITLE_CLASS).alias("subtitle"))
        return F.filter(both, lambda card: card["title"].isNotNull() & card["subtitle"].isNotNull())

    def posting(card: Column) -> Column:
        company = F.coalesce(element_text(F.get(element_inner_html(card["subtitle"], "a", None), 0)), F.lit(""))
        return F.struct(element_text(card["title"]).alias("title"), company.alias("company_name"))

    return F.transform(once(visible_html(html), paired), posting)


def distinct_paired_titles(html: Column) -> Column:
    """Number of distinct job titles among cards that pair a title with a company subtitle.

    Titles and subtitles are paired by position; with n the shorter list's
    length, the first n titles are compared exactly (case and inner spaces count).
    """

    def titles(page: Column) -> Column:
        n = F.size(element_inner_html(page, "h4", CARD_SUBTITLE_CLASS))
        return F.transform(F.slice(element_inner_html(page, "h3", CARD_TITLE_CLASS), F.lit(1), n), element_text)

    return F.size(F.array_distinct(once(visible_html(html), titles))).cast("bigint")

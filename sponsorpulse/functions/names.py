"""Sponsor-name cleaning: search keys, job-search phrases and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of characters that are not whitespace.  Whitespace here is
# ASCII whitespace, the information separators U+001C..U+001F, NEL (U+0085)
# and every Unicode space separator (category Z), the set a plain Python
# str.split() breaks on.
TOKEN_PATTERN = r"[^\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+"


def name_lookup_key(name: Column, tokens: int = 2) -> Column:
    """Cleaned search key of a raw sponsor name.

    Commas and periods are deleted (not replaced), the rest is split on runs of
    whitespace and the first ``tokens`` tokens are joined by one space.  Case
    and accents are kept; a name with no token gives "".
    """
    cleaned = F.translate(name, ",.", "")
    words = F.regexp_extract_all(cleaned, F.lit(TOKEN_PATTERN), 0)
    return F.array_join(F.slice(words, 1, tokens), " ")


def search_phrase(name: Column) -> Column:
    """Job-search phrase of a sponsor: the raw name in double quotes (NULL stays NULL)."""
    return F.concat(F.lit('"'), name, F.lit('"'))


def percent_encode(text: Column) -> Column:
    """RFC 3986 percent-encoding of UTF-8 bytes.

    Letters, digits and ``-_.~`` stay; every other byte becomes ``%XX`` in
    upper-case hex, space included.  Built on ``url_encode`` (form encoding),
    whose only differences are '+' for space, a literal '*' and an encoded '~'.
    """
    form = F.url_encode(text)
    return F.replace(
        F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )

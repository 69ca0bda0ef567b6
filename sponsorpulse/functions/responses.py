"""Reading stored security-search responses (JSON text), JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIT = "hit"
EMPTY = "empty"
ERROR = "error"

# Members of a search hit that describe the security, and the column each fills.
HIT_FIELDS = (
    ("figi", "figi"),
    ("name", "name"),
    ("ticker", "ticker"),
    ("exchCode", "exch_code"),
    ("compositeFIGI", "composite_figi"),
    ("securityType", "hit_security_type"),
    ("marketSector", "market_sector"),
    ("shareClassFIGI", "share_class_figi"),
)

HIT_SCHEMA = T.StructType([T.StructField(member, T.StringType()) for member, _ in HIT_FIELDS])


def hit_count(body: Column) -> Column:
    """Length of the ``data`` array; 0 for the empty object; NULL for anything else.

    Anything else is an error body, an object without a ``data`` array,
    invalid or truncated JSON, or NULL.
    """
    # The parser stops behind the first value; only a body that fits into an array and into an
    # object as one value has nothing behind it.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1) & F.try_parse_json(
        F.concat(F.lit('{"body":'), body, F.lit("}"))
    ).isNotNull()
    whole = F.when(alone, F.try_parse_json(body))
    data = F.try_variant_get(whole, "$.data", "array<variant>")
    empty = F.schema_of_variant(whole) == "OBJECT<>"
    is_array = F.schema_of_variant(F.try_variant_get(whole, "$.data", "variant")).startswith("ARRAY<")
    return F.when(empty, F.lit(0)).when(is_array, F.size(data))


def response_status(body: Column) -> Column:
    """"hit" for a non-empty ``data`` array, "empty" for ``[]`` or ``{}``, else "error"."""
    n = hit_count(body)
    return F.when(n > 0, F.lit(HIT)).when(n == 0, F.lit(EMPTY)).otherwise(F.lit(ERROR))


def first_hit(body: Column) -> Column:
    """The first hit of ``data`` as a struct of the security members (later hits ignored)."""
    return F.from_json(F.get_json_object(body, "$.data[0]"), HIT_SCHEMA)

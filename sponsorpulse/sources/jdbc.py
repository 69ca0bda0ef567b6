"""Reading the registry's study table from its relational database in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STUDY_ID_DIGITS = 8
"""Registry study ids are "NCT" followed by eight digits."""


def study_number(study_id: str | None, default: int) -> int:
    """The number in a study id; ``default`` for anything else."""
    digits = (study_id or "").removeprefix("NCT")
    return int(digits) if digits.isdecimal() and len(digits) == STUDY_ID_DIGITS else default


def study_id_slices(
    slices: int, first: int = 0, last: int = 10**STUDY_ID_DIGITS - 1, column: str = "nct_id", digits: int = STUDY_ID_DIGITS
) -> list[str]:
    """WHERE clauses splitting the study numbers ``first`` to ``last`` into ``slices`` equal ranges.

    The clauses compare the id text with fixed-width bounds, so the database
    can use its index on the id, and together they cover every id exactly
    once (the first also takes ids below the number range, the last those
    above it, and one more clause takes NULL ids).
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    span = last - first + 1
    bounds = [f"NCT{first + (span * i) // slices:0{digits}d}" for i in range(1, slices)]
    clauses = []
    for i in range(slices):
        lo = f"{column} >= '{bounds[i - 1]}'" if i > 0 else None
        hi = f"{column} < '{bounds[i]}'" if i < slices - 1 else None
        clauses.append(" AND ".join(c for c in (lo, hi) if c) or "1 = 1")
    clauses[0] = f"({clauses[0]}) OR {column} IS NULL" if slices > 1 else clauses[0]
    return clauses


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    slices: int = 16,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole table, read by ``slices`` concurrent queries over study-id ranges.

    The ranges divide the span between the table's smallest and largest id, which the database
    reads from its index, so that ids crowded into one corner of the number space still spread.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    ends = f"(SELECT MIN(nct_id) AS first_id, MAX(nct_id) AS last_id FROM {table}) id_range"
    first_id, last_id = spark.read.jdbc(url, ends, properties=props).first()
    first, last = study_number(first_id, 0), study_number(last_id, 10**STUDY_ID_DIGITS - 1)
    return spark.read.jdbc(url, table, predicates=study_id_slices(slices, first, last), properties=props)

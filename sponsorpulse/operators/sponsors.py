"""The sponsor dimension: screening the registry, registering names, sponsor states.

A sponsor row is in one of three states:

* pending   - no job-search phrase and no end date: waiting for a security search;
* matched   - phrase set and security columns filled;
* unmatched - phrase set and ``end_date`` equal to ``start_date``.

Matched and unmatched sponsors are *tracked*: their job counts are collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.functions.names import name_lookup_key, percent_encode
from sponsorpulse.sources.tables import KEY, SPONSOR_COLUMNS, SPONSORS_SCHEMA, conform_schema

# The late-stage industry screen, matched byte for byte.
LATE_STAGE_PHASES = ("Phase 3", "Phase 2/Phase 3")
CLOSING_STATUSES = ("Active, not recruiting", "Completed")
INDUSTRY_CLASS = "INDUSTRY"
REDACTED_SPONSOR = "[Redacted]"
RECENT_MONTHS = 3

SECURITY_TYPES = ("ADR", "Common Stock")
EXCHANGE_CODE = "US"
JOB_SEARCH_URL = "https://www.linkedin.com/jobs/search/"
JOB_SEARCH_LOCATION = "US"

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def is_pending() -> Column:
    """Pending rows: no search phrase and no end date."""
    return F.col("linkedin_source_name").isNull() & F.col("end_date").isNull()


def screened_studies(studies: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Studies passing the late-stage industry screen, all columns.

    The screen: phase "Phase 3" or "Phase 2/Phase 3"; status "Active, not
    recruiting" or "Completed"; class "INDUSTRY"; last update on or after
    ``as_of`` minus three calendar months (month ends clamp); a sponsor that is
    neither NULL nor "[Redacted]".  All bounds are literals after constant
    folding, so they reach the Parquet scan as pushed filters.
    """
    since = F.add_months(F.lit(as_of), -RECENT_MONTHS)
    return studies.where(
        F.col("phase").isin(*LATE_STAGE_PHASES)
        & F.col("overall_status").isin(*CLOSING_STATUSES)
        & (F.col("source_class") == F.lit(INDUSTRY_CLASS))
        & (F.col("last_update_submitted_date") >= since)
        & (F.col("source") != F.lit(REDACTED_SPONSOR))
    )


def late_stage_industry_studies(studies: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The screened studies, one row per study, with the columns that the screen reads."""
    return screened_studies(studies, as_of).select(
        "nct_id", "source", "phase", "overall_status", "source_class", "last_update_submitted_date"
    )


def sponsor_cohort(studies: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct raw sponsor names (byte-exact) with a qualifying study."""
    return (
        late_stage_industry_studies(studies, as_of)
        .select(F.col("source").alias("nct_source_name"))
        .distinct()
    )


def new_sponsor_names(cohort: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Cohort names the dimension does not hold in any state (byte-exact)."""
    known = sponsors.select("nct_source_name")
    return cohort.join(known, "nct_source_name", "left_anti")


def max_sponsor_key(sponsors: DataFrame) -> DataFrame:
    """One row: the largest key issued so far, 0 for an empty dimension."""
    return sponsors.agg(F.coalesce(F.max(KEY), F.lit(0).cast("bigint")).alias("max_key"))


def number_in_order(
    df: DataFrame,
    order_col: str,
    out_col: str,
    base: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Number rows 1..n by ``order_col`` (byte order) plus the value of one-row ``base``.

    A global ``row_number`` would pull every row into one task.  Instead rows
    are range-partitioned by the order column and persisted so each row's
    partition id is fixed; rows are numbered within their partition, and each
    partition is offset by the sizes of the partitions before it (a table with
    one row per partition).  ``materialize`` persists the labelled rows
    reliably (a written table); by default they are checkpointed.
    """
    labelled = df.repartitionByRange(F.col(order_col)).withColumn("_part", F.spark_partition_id())
    parted = materialize(labelled) if materialize is not None else labelled.checkpoint(eager=True)
    within = parted.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(F.col(order_col)))
    )
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    base_value = base.select(base.columns[0]).scalar()
    return (
        within.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (base_value + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def registration_rows(
    new_names: DataFrame,
    sponsors: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Pending dimension rows for new names: keys max+1, max+2, ... in name order."""
    numbered = number_in_order(new_names, "nct_source_name", KEY, max_sponsor_key(sponsors), materialize)
    return conform_schema(numbered.withColumn("start_date", F.lit(as_of)), SPONSORS_SCHEMA)


def pending_sponsors(sponsors: DataFrame) -> DataFrame:
    """Rows waiting for a security search, all columns unchanged, repeats kept."""
    return sponsors.where(is_pending()).select(*SPONSOR_COLUMNS)


def tracked_sponsors(sponsors: DataFrame) -> DataFrame:
    """Distinct (key, phrase) of sponsors holding a search phrase, matched or not."""
    return (
        sponsors.where(F.col("linkedin_source_name").isNotNull())
        .select(KEY, "linkedin_source_name")
        .distinct()
    )


def name_lookup_keys(sponsors: DataFrame) -> DataFrame:
    """The cleaned two-word search key of each distinct pending (key, name)."""
    return (
        sponsors.where(is_pending())
        .select(KEY, "nct_source_name")
        .distinct()
        .withColumn("lookup_key", name_lookup_key(F.col("nct_source_name")))
    )


def security_search_requests(sponsors: DataFrame) -> DataFrame:
    """Two searches (ADR and common stock, US listings) per distinct pending lookup key."""
    keys = (
        sponsors.where(is_pending())
        .select(name_lookup_key(F.col("nct_source_name")).alias("query"))
        .distinct()
    )
    return keys.select(
        "query",
        F.lit(EXCHANGE_CODE).alias("exch_code"),
        F.explode(F.array(*[F.lit(t) for t in SECURITY_TYPES])).alias("security_type"),
    )


def job_search_requests(sponsors: DataFrame, base_url: str = JOB_SEARCH_URL) -> DataFrame:
    """One job-search URL per tracked (key, phrase), the phrase percent-encoded."""
    tracked = tracked_sponsors(sponsors).where(F.col("linkedin_source_name") != F.lit(""))
    return tracked.withColumn(
        "url",
        F.concat(
            F.lit(base_url + "?keywords="),
            percent_encode(F.col("linkedin_source_name")),
            F.lit(f"&location={JOB_SEARCH_LOCATION}"),
        ),
    )


def delete_pending_sponsors(sponsors: DataFrame) -> DataFrame:
    """The dimension without every row whose key belongs to a pending row (NULL keys stay)."""
    pending_keys = sponsors.where(is_pending() & F.col(KEY).isNotNull()).select(KEY).distinct()
    return sponsors.join(pending_keys, KEY, "left_anti").select(*SPONSOR_COLUMNS)


def sponsor_key_conflicts(sponsors: DataFrame) -> DataFrame:
    """Keys stored on two or more rows, with row and distinct-version counts."""
    return (
        sponsors.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct(F.struct(*SPONSOR_COLUMNS)).alias("num_versions"),
            F.max(is_pending()).alias("has_pending"),
        )
        .where(F.col("num_rows") >= 2)
    )

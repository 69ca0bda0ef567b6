"""Resolving pending sponsors to listed securities from stored search responses.

Each pending sponsor is searched under its cleaned lookup key twice: once for
ADRs and once for common stock on US exchanges.  The ADR is preferred; the
first hit of a search is taken as is.  Responses are parsed where they lie
(map side); only the small parsed result is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorpulse.functions.names import name_lookup_key, search_phrase
from sponsorpulse.functions.responses import EMPTY, HIT, HIT_FIELDS, first_hit, hit_count, response_status
from sponsorpulse.operators.sponsors import is_pending
from sponsorpulse.sources.tables import KEY, SPONSOR_COLUMNS

ADR = "ADR"
COMMON_STOCK = "Common Stock"

MATCHED = "matched"
UNMATCHED = "unmatched"
PENDING = "pending"

HIT_COLUMNS = [col for _, col in HIT_FIELDS]

# Where each parsed hit column lands in the sponsor dimension.
DIMENSION_FIELDS = {
    "figi": "figi_id",
    "name": "figi_source_name",
    "ticker": "ticker",
    "exch_code": "exchange_code",
    "hit_security_type": "security_type",
    "market_sector": "market_sector",
    "composite_figi": "figi_composite",
    "share_class_figi": "share_class",
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with its status ("hit", "empty", "error") and hit count."""
    return responses.select(
        "response_id",
        "lookup_key",
        "security_type",
        response_status(F.col("body")).alias("status"),
        hit_count(F.col("body")).cast("int").alias("hit_count"),
    )


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Each response parsed where it lies: status and first-hit fields, no JSON text kept."""
    status = response_status(F.col("body"))
    hit = first_hit(F.col("body"))
    return responses.select(
        "lookup_key",
        "security_type",
        "requested_at",
        "response_id",
        status.alias("status"),
        *[F.when(status == F.lit(HIT), hit[member]).alias(col) for member, col in HIT_FIELDS],
    )


def latest_response() -> Column:
    """Aggregate picking the latest parsed response (tie: larger id) of a group."""
    payload = F.struct("response_id", "status", *HIT_COLUMNS)
    return F.max_by(payload, F.struct("requested_at", "response_id")).alias("_r")


def flatten_latest(grouped: DataFrame) -> DataFrame:
    """Columns of the latest response picked by ``latest_response``."""
    return grouped.select(
        "lookup_key", "security_type", "_r.response_id", "_r.status", *[f"_r.{c}" for c in HIT_COLUMNS]
    )


def effective_responses(responses: DataFrame) -> DataFrame:
    """Per (lookup key, requested type), the latest response (tie: larger id), parsed.

    Bodies are parsed before the shuffle, and the latest one is chosen with a
    partial ``max_by`` aggregate, so no JSON text crosses the network.
    """
    grouped = parsed_responses(responses).groupBy("lookup_key", "security_type").agg(latest_response())
    return flatten_latest(grouped)


def prefer_security(responses: DataFrame) -> DataFrame:
    """Per lookup key, the security chosen: first ADR hit, else first common-stock hit.

    Outcome "matched" with the chosen type and its hit's fields; "unmatched"
    when both searches came back empty; "pending" otherwise (an error or a
    missing search that could still change the answer).
    """
    return choose_security(effective_responses(responses))


def choose_security(eff: DataFrame) -> DataFrame:
    """``prefer_security`` over already reduced effective responses."""
    fields = F.struct("status", *HIT_COLUMNS)
    per_key = eff.groupBy("lookup_key").agg(
        F.max(F.when(F.col("security_type") == F.lit(ADR), fields)).alias("_adr"),
        F.max(F.when(F.col("security_type") == F.lit(COMMON_STOCK), fields)).alias("_cs"),
    )
    adr, cs = F.col("_adr.status"), F.col("_cs.status")
    adr_hit = adr == F.lit(HIT)
    cs_hit = (adr == F.lit(EMPTY)) & (cs == F.lit(HIT))
    both_empty = (adr == F.lit(EMPTY)) & (cs == F.lit(EMPTY))
    outcome = (
        F.when(adr_hit, F.lit(MATCHED))
        .when(cs_hit, F.lit(MATCHED))
        .when(both_empty, F.lit(UNMATCHED))
        .otherwise(F.lit(PENDING))
    )
    chosen_type = F.when(adr_hit, F.lit(ADR)).when(cs_hit, F.lit(COMMON_STOCK))
    chosen = F.when(adr_hit, F.col("_adr")).when(cs_hit, F.col("_cs"))
    return per_key.select(
        "lookup_key",
        outcome.alias("outcome"),
        chosen_type.alias("chosen_type"),
        *[chosen[c].alias(c) for c in HIT_COLUMNS],
    )


def _pending_with_choice(sponsors: DataFrame, choices: DataFrame) -> DataFrame:
    """Pending rows with their lookup key, outcome and the chosen hit as ``_hit_*`` columns.

    Choices grow with the sponsors, so they are merged, not broadcast through the driver.
    """
    pending = sponsors.where(is_pending()).withColumn("lookup_key", name_lookup_key(F.col("nct_source_name")))
    choice = choices.select(
        "lookup_key", "outcome", *[F.col(c).alias(f"_hit_{c}") for c in HIT_COLUMNS]
    )
    return pending.join(choice.hint("merge"), "lookup_key", "left").withColumn(
        "outcome", F.coalesce(F.col("outcome"), F.lit(PENDING))
    )


def enrichment_outcomes(sponsors: DataFrame, responses: DataFrame) -> DataFrame:
    """Per pending row (repeats kept): lookup key, outcome and chosen ticker.

    One choice per lookup key joins each pending row, so n rows sharing a key
    stay n rows.
    """
    return _pending_with_choice(sponsors, prefer_security(responses)).select(
        KEY, "nct_source_name", "lookup_key", "outcome", F.col("_hit_ticker").alias("ticker")
    )


def apply_outcomes(decided: DataFrame) -> DataFrame:
    """Dimension rows from pending rows carrying an outcome and ``_hit_*`` columns."""
    outcome = F.col("outcome")
    matched = outcome == F.lit(MATCHED)
    from_hit = {dim: hit for hit, dim in DIMENSION_FIELDS.items()}
    columns = []
    for name in SPONSOR_COLUMNS:
        if name in from_hit:
            col = F.when(matched, F.col(f"_hit_{from_hit[name]}")).otherwise(F.col(name))
        elif name == "end_date":
            col = F.when(outcome == F.lit(UNMATCHED), F.col("start_date")).otherwise(F.col(name))
        elif name == "linkedin_source_name":
            col = F.when(outcome != F.lit(PENDING), search_phrase(F.col("nct_source_name"))).otherwise(F.col(name))
        else:
            col = F.col(name)
        columns.append(col.alias(name))
    return decided.select(*columns)


def enrich_sponsors(sponsors: DataFrame, responses: DataFrame) -> DataFrame:
    """The next dimension version after applying the search responses (see ``apply_choices``)."""
    return apply_choices(sponsors, prefer_security(responses))


def apply_choices(sponsors: DataFrame, choices: DataFrame) -> DataFrame:
    """The next dimension version given one chosen security per lookup key (``choose_security``).

    Pending rows become matched (security fields from the chosen hit),
    unmatched (``end_date`` = ``start_date``) or stay pending unchanged; the
    first two get the quoted raw name as job-search phrase.  Other rows sharing
    a pending row's key are dropped; the remaining rows pass unchanged.
    """
    rest = sponsors.where(~is_pending()).join(
        sponsors.where(is_pending() & F.col(KEY).isNotNull()).select(KEY).distinct().hint("merge"), KEY, "left_anti"
    )
    enriched = apply_outcomes(_pending_with_choice(sponsors, choices))
    return rest.select(*SPONSOR_COLUMNS).unionByName(enriched)


def changed_rows(sponsors: DataFrame, choices: DataFrame) -> DataFrame:
    """The pending rows that the chosen securities decide (matched or unmatched), in their new form."""
    decided = _pending_with_choice(sponsors, choices).where(F.col("outcome") != F.lit(PENDING))
    return apply_outcomes(decided)

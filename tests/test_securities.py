"""The enrichment decision table on hand-built responses."""

import datetime as dt

from pyspark.sql import functions as F

from sponsorpulse.operators import securities
from sponsorpulse.sources.tables import SECURITY_RESPONSES_SCHEMA, SPONSORS_SCHEMA

T0 = dt.datetime(2024, 12, 31, 3, tzinfo=dt.timezone.utc)

# Made-up search responses and sponsors for the test.
HIT_A = '{"data": [{"figi": "F-ADR", "name": "A ADR", "ticker": "AAA", "exchCode": "US", "securityType": "ADR"}, {"figi": "LATER"}]}'
HIT_C = '{"data": [{"figi": "F-CS", "name": "C CS", "ticker": "CCC", "exchCode": "US", "securityType": "Common Stock"}]}'
EMPTY, EMPTY_OBJ, ERROR, TRUNC = '{"data": []}', "{}", '{"error": "Invalid request"}', '{"data": [{"figi": '

CASES = {
    # lookup key: [(type, body, seconds after T0)], expected outcome, chosen figi
    "Adr Hit": ([("ADR", HIT_A, 0), ("Common Stock", HIT_C, 1)], "matched", "F-ADR"),
    "Adr Empty": ([("ADR", EMPTY, 0), ("Common Stock", HIT_C, 1)], "matched", "F-CS"),
    "Both Empty": ([("ADR", EMPTY_OBJ, 0), ("Common Stock", EMPTY, 1)], "unmatched", None),
    "Adr Error": ([("ADR", ERROR, 0), ("Common Stock", HIT_C, 1)], "pending", None),
    "Cs Missing": ([("ADR", EMPTY, 0)], "pending", None),
    "Cs Broken": ([("ADR", EMPTY, 0), ("Common Stock", TRUNC, 1)], "pending", None),
    "Retried Adr": ([("ADR", ERROR, 0), ("ADR", HIT_A, 30), ("Common Stock", ERROR, 1)], "matched", "F-ADR"),
    "Retry Failed": ([("ADR", HIT_A, 0), ("ADR", ERROR, 30)], "pending", None),
    "Adr Only Hit": ([("ADR", HIT_A, 0)], "matched", "F-ADR"),
}


def _responses(spark):
    rows, rid = [], 0
    for key, (calls, _, _) in CASES.items():
        for kind, body, sec in calls:
            rid += 1
            rows.append((rid, key, kind, T0 + dt.timedelta(seconds=sec), body))
    return spark.createDataFrame(rows, SECURITY_RESPONSES_SCHEMA)


def _sponsor(key, name, phrase=None, end=None, ticker=None):
    return (key, None, None, ticker, None, None, None, None, None, dt.date(2024, 12, 1), end, name, phrase)


def test_prefer_security_decision_table(spark):
    got = {r.lookup_key: r for r in securities.prefer_security(_responses(spark)).collect()}
    for key, (_, outcome, figi) in CASES.items():
        assert got[key].outcome == outcome, key
        assert got[key].figi == figi, key
        if outcome != "matched":
            assert got[key].chosen_type is None and got[key].ticker is None


def test_enrich_applies_outcomes_and_drops_stale_rows_of_pending_keys(spark):
    dim = spark.createDataFrame(
        [
            _sponsor(1, "Adr, Hit Inc."),            # matched on the ADR hit
            _sponsor(2, "Adr Hit"),                  # same lookup key: also matched, two rows stay two
            _sponsor(3, "Both Empty Ltd"),           # unmatched
            _sponsor(4, "Adr  Error"),               # stays pending, unchanged
            _sponsor(5, "Nobody Searched"),          # no response at all: pending
            _sponsor(1, "Adr, Hit Inc.", '"Adr, Hit Inc."', ticker="OLD"),  # stale copy of key 1: dropped
            _sponsor(6, "Kept As Is", '"Kept As Is"', ticker="KEEP"),
            _sponsor(6, "Kept As Is", '"Kept As Is"', ticker="KEEP"),       # exact repeat: kept
        ],
        SPONSORS_SCHEMA,
    )
    out = securities.enrich_sponsors(dim, _responses(spark))
    rows = sorted(out.collect(), key=lambda r: (r.figi_primary_key, r.nct_source_name))
    by_key = {}
    for r in rows:
        by_key.setdefault(r.figi_primary_key, []).append(r)
    assert [r.ticker for r in by_key[1]] == ["AAA"] and by_key[1][0].linkedin_source_name == '"Adr, Hit Inc."'
    assert by_key[2][0].figi_id == "F-ADR" and by_key[2][0].security_type == "ADR"
    assert by_key[3][0].end_date == by_key[3][0].start_date and by_key[3][0].linkedin_source_name == '"Both Empty Ltd"'
    assert by_key[3][0].figi_id is None
    assert by_key[4][0].linkedin_source_name is None and by_key[4][0].end_date is None
    assert by_key[5][0].linkedin_source_name is None
    assert len(by_key[6]) == 2
    outcomes = securities.enrichment_outcomes(dim, _responses(spark))
    assert outcomes.where(F.col("outcome") == "matched").count() == 2
    assert outcomes.count() == 5

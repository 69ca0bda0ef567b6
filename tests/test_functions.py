import urllib.parse

import pytest
from pyspark.sql import functions as F

from sponsorpulse.functions.growth import growth_ratio
from sponsorpulse.functions.html import count_to_long
from sponsorpulse.functions.names import name_lookup_key, percent_encode, search_phrase
from sponsorpulse.functions.responses import hit_count, response_status


def _one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first()["r"]


# Sponsor names, phrases and response bodies below are made up for the tests.
@pytest.mark.parametrize(
    "raw, key",
    [
        ("Acme, Inc.", "Acme Inc"),
        ("  Borealis\tBio  Labs", "Borealis Bio"),
        ("A.B. Cedar Ltd", "AB Cedar"),
        ("Delta,Echo Co", "DeltaEcho Co"),
        ("Émile Pharma GmbH", "Émile Pharma"),
        ("Solo", "Solo"),
        (" \n ", ""),
        ("", ""),
        ("UPPER case\nName", "UPPER case"),
        ("x\x1fy z", "x y"),
    ],
)
def test_name_lookup_key(spark, raw, key):
    assert _one(spark, name_lookup_key, raw) == key


def test_name_lookup_key_matches_python_split(spark):
    names = ["A  B　C", "Tab\tSep\rX", "Dots...and,,commas Ltd", " Line Sep", "NoSpace"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(name_lookup_key(F.col("v"))).collect()]
    assert got == [" ".join(n.replace(",", "").replace(".", "").split()[:2]) for n in names]


def test_search_phrase_keeps_raw_name_and_null(spark):
    assert _one(spark, search_phrase, " Acme  Inc ") == '" Acme  Inc "'
    assert _one(spark, search_phrase, None) is None


@pytest.mark.parametrize("phrase", ['"Acme & Sons"', "a b+c*d~e", "Ünïcødé 日本", "100% /?#=", ""])
def test_percent_encode_matches_rfc3986(spark, phrase):
    assert _one(spark, percent_encode, phrase) == urllib.parse.quote(phrase, safe="")


@pytest.mark.parametrize(
    "body, status, n",
    [
        ('{"data": [{"figi": "X"}]}', "hit", 1),
        ('{ "data" : [ {}, {} ] }', "hit", 2),
        ('{"data": []}', "empty", 0),
        ("{}", "empty", 0),
        ("  { }  ", "empty", 0),
        ('{"error": "Invalid request"}', "error", None),
        ('{"data": null}', "error", None),
        ('{"data": {}}', "error", None),
        ('{"data": [{"figi": "X"', "error", None),
        ("[]", "error", None),
        ("not json", "error", None),
        (None, "error", None),
        ("", "error", None),
    ],
)
def test_response_status(spark, body, status, n):
    assert _one(spark, response_status, body) == status
    assert _one(spark, hit_count, body) == n


@pytest.mark.parametrize(
    "text, n",
    [("1,000+", 1000), ("42", 42), (" 42", None), ("", None), ("3.4K", None), (None, None), ("0", 0), ("+,", None)],
)
def test_count_to_long(spark, text, n):
    assert _one(spark, count_to_long, text) == n


def test_growth_ratio(spark):
    df = spark.createDataFrame([(12, 10.0), (5, 0.0), (None, 3.0), (3, None)], "c bigint, b double")
    got = [r[0] for r in df.select(growth_ratio(F.col("c"), F.col("b"))).collect()]
    assert got[0] == pytest.approx(0.2) and got[1:] == [None, None, None]


def test_study_id_slices_cover_every_id_once():
    import re

    from sponsorpulse.sources.jdbc import study_id_slices

    clauses = study_id_slices(5)
    ids = ["NCT00000000", "NCT19999999", "NCT20000000", "NCT05012345", "NCT99999999", "NCT6", None]

    def holds(clause, v):
        if v is None:
            return "IS NULL" in clause
        parts = re.findall(r"nct_id (>=|<) '([^']+)'", clause.split(" OR ")[0])
        return all((v >= b) if op == ">=" else (v < b) for op, b in parts)

    for v in ids:
        assert sum(holds(c, v) for c in clauses) == 1, v


def test_study_id_slices_divide_the_range_in_use():
    from sponsorpulse.sources.jdbc import study_id_slices, study_number

    first, last = study_number("NCT01000000", 0), study_number("NCT01017999", 0)
    assert study_id_slices(3, first, last) == [
        "(nct_id < 'NCT01006000') OR nct_id IS NULL",
        "nct_id >= 'NCT01006000' AND nct_id < 'NCT01012000'",
        "nct_id >= 'NCT01012000'",
    ]
    assert study_number(None, 7) == study_number("other", 7) == 7

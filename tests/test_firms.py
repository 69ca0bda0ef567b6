import datetime as dt

from sponsorpulse.operators import firms
from sponsorpulse.sources.tables import SPONSORS_SCHEMA, conform_schema

DAY = dt.date(2024, 12, 30)


def dimension(spark, rows):
    """Made-up sponsors: (key, name, share class, ticker)."""
    given = spark.createDataFrame(rows, "figi_primary_key long, nct_source_name string, share_class string, ticker string")
    return conform_schema(given, SPONSORS_SCHEMA)


def test_a_long_chain_of_sponsors_is_one_firm(spark):
    # Sponsors 2n and 2n + 1 share a name, 2n + 1 and 2n + 2 a share class.
    chain = [(i, f"Firm{i // 2} Pharma No{i}", f"S{(i + 1) // 2}", None) for i in range(10, 1010)]
    alone = [(1, "", "", None), (2, "", "", None), (3, ".,", None, None), (5, "FIRM7", None, None)]
    found = {r.figi_primary_key: (r.firm_key, r.num_sponsors) for r in firms.same_firm_sponsors(dimension(spark, chain + alone + chain[:9])).collect()}
    assert found == {i: (10, 1000) for i in range(10, 1010)} | {i: (i, 1) for i, *_ in alone}
    assert firms.same_firm_sponsors(dimension(spark, [])).count() == 0


def test_dossier_merges_the_spellings_of_a_firm(spark):
    sponsors = dimension(spark, [(1, "Acme Bio Inc", "S", "ACM"), (1, "Acme Bio Inc", "S", "ACM"), (2, "ACME BIO", None, None), (3, "Other Co", None, None), (4, "New Co X", None, "NEW")])
    ago = lambda days: dt.datetime(2024, 12, 30, 4, tzinfo=dt.timezone.utc) - dt.timedelta(days=days)
    counts = [(1, 10, ago(1)), (2, 12, ago(1)), (2, 8, ago(30)), (1, 99, ago(31)), (1, 15, ago(0)), (1, 15, ago(0)), (2, None, ago(0)), (4, 1000, ago(0)), (4, 5, ago(2))]
    studies = [("Acme Bio Inc", dt.date(2025, 5, 1)), ("ACME BIO", dt.date(2025, 3, 1)), ("ACME BIO", dt.date(2024, 3, 1)), ("Acme bio", dt.date(2025, 1, 1))]
    found = firms.firm_dossiers(
        sponsors,
        spark.createDataFrame(studies, "source string, primary_completion_date date"),
        spark.createDataFrame(counts, "figi_primary_key long, num_jobs long, timestamp timestamp"),
        DAY,
        dt.date(2024, 12, 31),
    )
    assert {tuple(r) for r in found.select("firm_key", "num_studies", "next_completion", "num_jobs", "monthly_growth").collect()} == {
        (1, 3, dt.date(2025, 3, 1), 15, 0.5),
        (4, 0, None, 1000, None),
    }
    assert {(tuple(r.names), tuple(r.tickers)) for r in found.collect()} == {(("ACME BIO", "Acme Bio Inc"), ("ACM",)), (("New Co X",), ("NEW",))}


def test_rare_words_decide_whether_a_security_fits(spark):
    rows = [(i, f"Word{i} Pharma, Inc.", f"WORD{i} pharma inc") for i in range(20)] + [(50, "Alpha Pharma Inc", "Beta Pharma Inc"), (51, "??", "!!")]
    given = spark.createDataFrame(rows, "figi_primary_key long, nct_source_name string, figi_source_name string").selectExpr("*", "'x' AS linkedin_source_name")
    found = {r.figi_primary_key: r.similarity for r in firms.check_security_matches(conform_schema(given, SPONSORS_SCHEMA)).collect()}
    assert all(abs(found[i] - 1) < 1e-12 for i in range(20)) and 0 < found[50] < 0.1 and found[51] == 0

"""The persisting jobs: laws of registration, enrichment, collection and the models."""

import datetime as dt
import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from sponsorpulse.operators import metrics, securities, sponsors
from sponsorpulse.plans import jobs, reference_sql
from sponsorpulse.plans.models import refresh_models
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import read_table, table_path
from tests.compare import assert_same, spark_rows

AS_OF = dt.date(2024, 12, 31)


@pytest.fixture(params=["sf0.01", "odd"])
def landed(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"{request.param} not present")
    return folder
RUN = dt.datetime(2024, 12, 31, 5, tzinfo=dt.timezone.utc)


def attached(spark, scratch, folder) -> LakeStore:
    return LakeStore(
        spark,
        scratch,
        base_sponsors=table_path(folder, "sponsors"),
        base_job_counts=table_path(folder, "job_counts"),
    )


def test_number_in_order_is_gapless_and_in_byte_order(spark, scratch):
    # Made-up names, including byte-order traps (case, accents, spaces).
    names = [f"Sponsor {i:04d}" for i in range(400)] + ["acme", "Acme", "Ácme", " Acme", "Acme "]
    df = spark.createDataFrame([(n,) for n in names], "nct_source_name string").repartition(7)
    base = spark.createDataFrame([(41,)], "max_key bigint")
    store = LakeStore(spark, scratch)
    got = sponsors.number_in_order(df, "nct_source_name", "k", base, store.stage)
    expected = df.select("nct_source_name", (F.row_number().over(Window.orderBy("nct_source_name")) + 41).alias("k"))
    assert spark_rows(got) == spark_rows(expected)
    keys = sorted(r.k for r in got.collect())
    assert keys == list(range(42, 42 + len(names)))


def test_register_then_rerun_adds_nothing(spark, scratch, landed):
    store = attached(spark, scratch, landed)
    studies = read_table(spark, landed, "studies")
    added = jobs.register_sponsors(store, studies, AS_OF, RUN)
    assert_same(added, reference_sql.statement("register_sponsors"), landed)
    dim = store.sponsors()
    assert dim.count() == read_table(spark, landed, "sponsors").count() + added.count()
    assert jobs.register_sponsors(store, studies, AS_OF, RUN + dt.timedelta(days=1)).count() == 0
    assert store.exists(f"{scratch}/nct_source_name/bronze/nct_source_name_12312024_050000.parquet/_SUCCESS")


def test_register_on_empty_dimension_starts_at_one(spark, scratch, sf001):
    store = LakeStore(spark, scratch)
    added = jobs.register_sponsors(store, read_table(spark, sf001, "studies"), AS_OF, RUN)
    keys = sorted(r.figi_primary_key for r in added.collect())
    assert keys == list(range(1, len(keys) + 1)) and keys


def test_enrich_matches_sql_and_is_idempotent(spark, scratch, landed):
    store = attached(spark, scratch, landed)
    responses = read_table(spark, landed, "security_responses")
    once = jobs.enrich_sponsors(store, responses, RUN)
    assert_same(once, reference_sql.statement("enrich_sponsors"), landed)
    twice = jobs.enrich_sponsors(store, responses, RUN + dt.timedelta(hours=1))
    assert spark_rows(once) == spark_rows(twice)
    changed = spark.read.parquet(f"{scratch}/figi/bronze/figi_update_12312024_050000.parquet")
    outcomes = securities.enrichment_outcomes(read_table(spark, landed, "sponsors"), responses)
    assert changed.count() == outcomes.where(F.col("outcome") != "pending").count()


def test_collect_rerun_adds_nothing_and_archives_each_run(spark, scratch, landed):
    store = attached(spark, scratch, landed)
    landed = read_table(spark, landed, "job_pages")
    before = store.job_counts().count()
    obs = jobs.collect_job_counts(store, landed, refresh=False)
    assert store.job_counts().count() == before + obs.count()
    jobs.collect_job_counts(store, landed, refresh=False)
    assert store.job_counts().count() == before + obs.count()
    runs = [r[0] for r in landed.select("run_ts").distinct().collect()]
    for run in runs:
        stamp = run.replace(tzinfo=dt.timezone.utc).strftime("%m%d%Y_%H%M%S")
        assert store.exists(f"{scratch}/jobs/bronze/jobs_{stamp}.parquet/_SUCCESS")


def test_daily_run_in_dependency_order(spark, scratch, sf001):
    store = attached(spark, scratch, sf001)
    rates = jobs.daily_refresh_run(
        store,
        read_table(spark, sf001, "studies"),
        read_table(spark, sf001, "security_responses"),
        read_table(spark, sf001, "job_pages"),
        AS_OF,
        RUN,
    )
    final_jobs, final_dim = store.job_counts().drop("day"), store.sponsors()
    assert spark_rows(rates) == spark_rows(metrics.jobs_growth_rates(final_jobs, final_dim))
    new_names = sponsors.new_sponsor_names(
        sponsors.sponsor_cohort(read_table(spark, sf001, "studies"), AS_OF), read_table(spark, sf001, "sponsors")
    )
    newly = final_dim.join(new_names, "nct_source_name", "left_semi")
    assert newly.count() == new_names.count()
    assert newly.where(sponsors.is_pending()).count() == newly.count()
    keys = [r[0] for r in newly.select("figi_primary_key").collect()]
    assert final_jobs.where(F.col("figi_primary_key").isin(keys)).count() == 0


def test_rerunning_the_daily_run_changes_nothing(spark, scratch, landed):
    store = attached(spark, scratch, landed)
    inputs = [read_table(spark, landed, t) for t in ("studies", "security_responses", "job_pages")]
    first = spark_rows(jobs.daily_refresh_run(store, *inputs, AS_OF, RUN))
    counts = store.sponsors().count(), store.job_counts().count()
    second = spark_rows(jobs.daily_refresh_run(store, *inputs, AS_OF, RUN))
    assert first == second
    assert (store.sponsors().count(), store.job_counts().count()) == counts


def test_ingest_studies_archives_and_versions(spark, scratch, sf001):
    store = LakeStore(spark, scratch)
    studies = read_table(spark, sf001, "studies")
    jobs.ingest_studies(store, studies, RUN)
    jobs.ingest_studies(store, studies, RUN + dt.timedelta(days=1))
    assert store.current_version_path("nct").endswith("version=0000000002")
    assert spark_rows(jobs.current_studies(store)) == spark_rows(studies)
    assert store.exists(f"{scratch}/nct/bronze/nct_studies_12312024_050000.parquet/_SUCCESS")


def test_job_search_requests_match_python(spark, sf001):
    import urllib.parse

    got = {(r.figi_primary_key, r.linkedin_source_name): r.url for r in sponsors.job_search_requests(read_table(spark, sf001, "sponsors")).collect()}
    expected = {
        (r.figi_primary_key, r.linkedin_source_name): "https://www.linkedin.com/jobs/search/?keywords="
        + urllib.parse.quote(r.linkedin_source_name, safe="")
        + "&location=US"
        for r in read_table(spark, sf001, "sponsors").collect()
        if r.linkedin_source_name
    }
    assert got == expected


def test_multi_day_run_from_an_empty_store(spark, scratch, landed):
    store = LakeStore(spark, scratch)
    studies = jobs.ingest_studies(store, read_table(spark, landed, "studies"), RUN)
    responses = read_table(spark, landed, "security_responses")
    landed = read_table(spark, landed, "job_pages")
    for day in range(2):
        as_of = AS_OF + dt.timedelta(days=day)
        run = RUN + dt.timedelta(days=day)
        jobs.daily_refresh_run(store, jobs.current_studies(store), responses, landed, as_of, run)
    dim = store.sponsors()
    keys = sorted(r[0] for r in dim.select("figi_primary_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    cohort = sponsors.sponsor_cohort(studies, AS_OF).count()
    assert dim.count() == cohort
    stored = store.job_counts()
    assert stored.groupBy("figi_primary_key", "timestamp").count().where(F.col("count") > 1).count() == 0
    tracked = sponsors.tracked_sponsors(dim).count()
    runs = landed.select("run_ts").distinct().count()
    assert stored.count() == tracked * runs
    assert spark_rows(spark.table("gold.jobs_daily_total")) == spark_rows(metrics.jobs_daily_total(stored.drop("day")))
    assert spark_rows(spark.table("gold.jobs_daily_weekly_monthly_growth")) == spark_rows(
        metrics.jobs_growth_rates(stored.drop("day"), dim)
    )


def test_landed_studies_fit_the_declared_schema(spark, sf001):
    from sponsorpulse.sources.tables import STUDIES_SCHEMA

    landed = read_table(spark, sf001, "studies")
    assert [(f.name, f.dataType) for f in landed.schema.fields] == [(f.name, f.dataType) for f in STUDIES_SCHEMA.fields]


def test_refresh_on_a_seeded_store_skips_days_without_known_sponsors(spark, scratch, sf001):
    from sponsorpulse.plans.models import latest_joined_day
    from sponsorpulse.sources.tables import JOB_COUNTS_SCHEMA

    store = LakeStore(spark, scratch)
    store.publish_sponsors(read_table(spark, sf001, "sponsors"))
    store.load_observations(read_table(spark, sf001, "job_counts"))
    # A made-up newer day holding only an orphan key and a NULL key.
    late = dt.datetime(2025, 1, 5, 4, tzinfo=dt.timezone.utc)
    orphans = spark.createDataFrame([(987654321, '"Nobody"', 5, late), (None, '"Nobody"', 7, late)], JOB_COUNTS_SCHEMA)
    store.load_observations(orphans)
    assert store.day_partitions()[-1] == dt.date(2025, 1, 5)
    assert latest_joined_day(store, store.sponsors()) == dt.date(2024, 12, 30)
    assert_same(refresh_models(store), reference_sql.statement("jobs_growth"), sf001)


def test_command_line_daily_and_refresh(spark, scratch, sf001):
    from sponsorpulse.plans import cli

    root = os.path.join(scratch, "store")
    assert cli.main(["daily", "--store", root, "--landed", sf001, "--as-of", "2024-12-31", "--seed"]) == 0
    assert cli.main(["refresh", "--store", root]) == 0
    store = LakeStore(spark, root)
    assert spark_rows(spark.table("silver.jobs_growth")) == spark_rows(
        metrics.jobs_growth(store.job_counts().drop("day"), store.sponsors())
    )
    with pytest.raises(RuntimeError):
        cli.main(["daily", "--store", root, "--landed", sf001, "--seed"])

"""The versioned store: committed versions only, never reused numbers, archives beside retries."""

import datetime as dt
import os

from sponsorpulse.plans.models import refresh_models
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import JOB_COUNTS_SCHEMA, read_table, table_path
from tests.compare import spark_rows

RUN = dt.datetime(2024, 12, 31, 5, tzinfo=dt.timezone.utc)


def test_interrupted_version_is_ignored_and_not_reused(spark, scratch, sf001):
    store = LakeStore(spark, scratch)
    dim = read_table(spark, sf001, "sponsors")
    first = store.publish_sponsors(dim)
    # An interrupted write: a version folder without its commit marker.
    os.makedirs(os.path.join(scratch, "sponsors", "version=0000000002"))
    assert store.current_version_path("sponsors").endswith("version=0000000001")
    assert spark_rows(store.sponsors()) == spark_rows(first)
    store.publish_sponsors(dim.limit(3))
    assert store.current_version_path("sponsors").endswith("version=0000000003")
    assert store.sponsors().count() == 3


def test_retried_archive_is_written_beside_the_first(spark, scratch, sf001):
    store = LakeStore(spark, scratch)
    rows = read_table(spark, sf001, "sponsors")
    store.archive(rows, "figi", "figi_update", RUN)
    again = store.archive(rows.limit(2), "figi", "figi_update", RUN)
    base = os.path.join(scratch, "figi", "bronze")
    assert sorted(os.listdir(base)) == ["figi_update_12312024_050000.parquet", "figi_update_12312024_050000_retry2.parquet"]
    assert again.count() == 2
    assert spark.read.parquet(os.path.join(base, "figi_update_12312024_050000.parquet")).count() == rows.count()


def test_many_runs_are_archived_and_appended_together(spark, scratch):
    """Made-up observations: a run a minute, of which the first ones were stored before."""
    store = LakeStore(spark, scratch)
    runs = [RUN + dt.timedelta(minutes=i) for i in range(200)]
    rows = spark.createDataFrame([(key, "a", i, run) for i, run in enumerate(runs) for key in (1, 2)], JOB_COUNTS_SCHEMA)
    store.load_observations(rows.where("num_jobs < 3 AND figi_primary_key = 1 OR num_jobs = 0"))
    assert store.append_observations(rows).count() == 400 - 4
    assert spark_rows(store.job_counts().drop("day")) == spark_rows(rows)
    names = {f"jobs_{run:%m%d%Y_%H%M%S}.parquet" for run in runs[1:]}
    assert set(os.listdir(os.path.join(scratch, "jobs", "bronze"))) == names
    assert spark.read.parquet(f"{scratch}/jobs/bronze/jobs_12312024_050100.parquet").count() == 1
    assert store.append_observations(rows).count() == 0
    assert set(os.listdir(os.path.join(scratch, "jobs", "bronze"))) == names


def test_views_belong_to_the_store_that_published_them(spark, scratch, sf001):
    own = LakeStore(spark, f"{scratch}/a", table_path(sf001, "sponsors"), table_path(sf001, "job_counts"))
    refresh_models(own)
    names = ("bronze.sponsors", "bronze.job_counts", "gold.jobs_daily_total", "gold.jobs_daily_weekly_monthly_growth")
    before = [spark.table(name).count() for name in names]
    other = LakeStore(spark, f"{scratch}/b")
    other.publish_sponsors(read_table(spark, sf001, "sponsors").limit(3))
    other.load_observations(read_table(spark, sf001, "job_counts").limit(3))
    assert before == [spark.table(name).count() for name in names]


def test_models_of_an_empty_store_are_empty(spark, scratch):
    assert refresh_models(LakeStore(spark, scratch)).count() == 0
    assert spark.table("gold.jobs_daily_total").count() == 0

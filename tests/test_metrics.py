"""Growth and total models on small hand-built observation tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sponsorpulse.operators import metrics, observations
from sponsorpulse.plans import queries
from sponsorpulse.sources.tables import JOB_COUNTS_SCHEMA, SPONSORS_SCHEMA, read_table
from tests.compare import spark_rows

D = dt.date(2024, 6, 30)


def ts(day_offset, hour=4):
    d = D + dt.timedelta(days=day_offset)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc)


def jobs_df(spark, rows):
    return spark.createDataFrame([(k, f'"{k}"', n, t) for k, n, t in rows], JOB_COUNTS_SCHEMA)


def dim_df(spark, rows):
    full = [(k, None, None, tick, None, None, None, None, None, dt.date(2024, 1, 1), None, name, f'"{name}"') for k, name, tick in rows]
    return spark.createDataFrame(full, SPONSORS_SCHEMA)


def growth_by_key(df):
    return {r["figi_primary_key"]: r.asDict() for r in df.collect()}


def test_windows_and_boundaries(spark):
    # Made-up sponsors and counts for the test.
    jobs = jobs_df(
        spark,
        [
            (1, 10, ts(0)), (1, 14, ts(0, 9)),      # D: max 14
            (1, 8, ts(-1)),                          # D-1
            (1, 6, ts(-7)), (1, None, ts(-7, 5)),   # week edge, NULL ignored
            (1, 100, ts(-30)),                       # month edge
            (1, 999, ts(-31)),                       # outside every window
            (2, 5, ts(-3)),                          # no current value
            (3, 1000, ts(0)), (3, 1000, ts(-1)),    # capped on every metric
            (9, 1, ts(5)),                           # orphan newer than D: never moves D
            (None, 1, ts(6)),
        ],
    )
    dim = dim_df(spark, [(1, "Acme", "ACM"), (2, "Beta", None), (3, "Gamma", "GAM"), (1, "Acme", "ACM")])
    g = growth_by_key(metrics.jobs_growth(jobs, dim))
    assert set(g) == {1, 2}
    assert g[1]["curr_day_num_jobs"] == 14 and g[1]["prev_day_num_jobs"] == 8
    assert g[1]["prev_week_num_jobs"] == pytest.approx((8 + 6) / 2)
    assert g[1]["prev_month_num_jobs"] == pytest.approx((8 + 6 + 100) / 3)
    assert g[2]["curr_day_num_jobs"] is None and g[2]["prev_week_num_jobs"] == pytest.approx(5)
    anchor = metrics.anchor_day_frame(jobs, dim).first()
    assert anchor.anchor_day == D and anchor.month_start == D - dt.timedelta(days=30)
    # The pruned scan with a known anchor gives the same rows as the lazy anchor.
    assert spark_rows(metrics.jobs_growth(jobs, dim, anchor=D)) == spark_rows(metrics.jobs_growth(jobs, dim))
    rates = growth_by_key(metrics.jobs_growth_rates(jobs, dim))
    assert set(rates) == {1}
    assert rates[1]["daily_growth"] == pytest.approx((14 - 8) / 8)


def test_not_in_rules(spark):
    # Made-up observations for the test.
    base = [(1, 10, ts(0)), (2, 20, ts(0)), (None, 5, ts(0))]
    # Nothing capped: every row counts, NULL keys included.
    total = metrics.jobs_daily_total(jobs_df(spark, base)).collect()
    assert [(r.day, r.total_num_jobs) for r in total] == [(D, 35)]
    # Key 2 capped on another day: its whole history and NULL keys drop.
    capped = base + [(2, 1000, ts(-1))]
    total = metrics.jobs_daily_total(jobs_df(spark, capped)).collect()
    assert [(r.day, r.total_num_jobs) for r in total] == [(D, 10)]
    # A capped row without a key empties the result.
    null_capped = base + [(None, 1200, ts(-1))]
    assert metrics.jobs_daily_total(jobs_df(spark, null_capped)).count() == 0
    assert observations.uncapped_observations(jobs_df(spark, null_capped)).count() == 0


def test_day_with_only_null_counts_is_dropped(spark):
    jobs = jobs_df(spark, [(1, None, ts(0)), (1, 3, ts(-1))])
    assert [(r.day, r.total_num_jobs) for r in metrics.jobs_daily_total(jobs).collect()] == [(D - dt.timedelta(days=1), 3)]


def test_daily_total_is_sorted_newest_first(spark, sf001):
    days = [r.day for r in queries.jobs_daily_total(spark, sf001).collect()]
    assert days == sorted(days, reverse=True)


def test_growth_history_latest_anchor_equals_growth_rates(spark, sf001):
    hist = queries.growth_history(spark, sf001)
    latest = hist.agg(F.max("anchor_day")).first()[0]
    assert spark_rows(hist.where(F.col("anchor_day") == latest).drop("anchor_day")) == spark_rows(
        queries.jobs_growth_rates(spark, sf001)
    )


def test_approx_active_sponsors_within_five_percent(spark, data_root):
    for sf in ("sf0.1", "odd"):
        folder = os.path.join(data_root, sf)
        approx = {r.day: r.active_sponsors for r in queries.approx_daily_active_sponsors(spark, folder).collect()}
        exact = {
            r.day: r.n
            for r in observations.with_day(read_table(spark, folder, "job_counts"))
            .groupBy("day")
            .agg(F.count_distinct("figi_primary_key").alias("n"))
            .collect()
        }
        assert approx.keys() == exact.keys()
        for day, n in exact.items():
            assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        names = ("jobs_growth_rates", "jobs_daily_total", "growth_history", "uncapped_monthly_growth", "register_sponsors")
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [spark_rows(getattr(queries, n)(spark, sf001)) for n in names]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [spark_rows(getattr(queries, n)(spark, sf001)) for n in names]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    names = ("jobs_daily_total", "jobs_growth_rates", "sponsor_observations", "growth_anchor_day", "growth_history")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = [spark_rows(getattr(queries, n)(spark, sf001)) for n in names]
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = [spark_rows(getattr(queries, n)(spark, sf001)) for n in names]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far

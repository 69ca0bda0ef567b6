"""Plan shape: work stays in the JVM, filters reach the scan, no single-task windows."""

import datetime as dt

import pytest

from sponsorpulse.operators import metrics
from sponsorpulse.plans import queries
from sponsorpulse.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    "sponsor_cohort",
    "jobs_daily_total",
    "jobs_growth_rates",
    "growth_history",
    "prefer_security",
    "enrichment_outcomes",
    "uncapped_weekly_growth",
    "approx_daily_active_sponsors",
]


def plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(queries, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_screen_is_pushed_to_the_scan(spark, sf001):
    text = plan(queries.late_stage_industry_studies(spark, sf001))
    assert "PushedFilters: [" in text
    for needle in ("In(phase", "In(overall_status", "EqualTo(source_class,INDUSTRY)", "GreaterThanOrEqual(last_update_submitted_date"):
        assert needle in text, text
    scan = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "brief_title" not in scan and "official_title" not in scan


def test_growth_scan_reads_only_the_window(spark, sf001):
    jobs, dim = read_table(spark, sf001, "job_counts"), read_table(spark, sf001, "sponsors")
    text = plan(metrics.jobs_growth(jobs, dim, anchor=dt.date(2024, 12, 30)))
    assert "GreaterThanOrEqual(timestamp" in text and "LessThan(timestamp" in text, text


def test_no_unpartitioned_window_over_observations(spark, sf001):
    for name in ("jobs_growth", "jobs_daily_total", "growth_history", "uncapped_daily_growth"):
        text = plan(getattr(queries, name)(spark, sf001))
        assert "Window [" not in text, (name, text)


def _ancestors(lines: list[str], index: int) -> list[str]:
    """Lines of the plan nodes above ``lines[index]``, nearest first."""

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    out, level = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if depth(line) < level:
            out.append(line)
            level = depth(line)
    return out


@pytest.mark.parametrize(
    "name",
    [
        "jobs_daily_total",
        "jobs_growth_rates",
        "uncapped_weekly_growth",
        "approx_daily_active_sponsors",
        "growth_history",
        "daily_job_sum",
        "capped_share_by_day",
        "orphan_observations",
        "repeated_observations",
    ],
)
def test_observations_are_partially_aggregated_before_any_shuffle(spark, sf001, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no side were small
    try:
        lines = plan(getattr(queries, name)(spark, sf001)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "job_counts" in line]
    assert scans
    for i in scans:
        above = _ancestors(lines, i)
        first_exchange = next(k for k, line in enumerate(above) if "Exchange" in line)
        assert any("HashAggregate" in line for line in above[:first_exchange]), "\n".join(reversed(above))

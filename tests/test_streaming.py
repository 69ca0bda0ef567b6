"""Streaming jobs fed in many small, out-of-order batches, with a restart, equal the batch jobs."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from sponsorpulse.operators import metrics, securities
from sponsorpulse.operators.observations import daily_job_stats
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import (
    JOB_COUNTS_SCHEMA,
    JOB_PAGES_SCHEMA,
    SECURITY_RESPONSES_SCHEMA,
    read_table,
    table_path,
)
from sponsorpulse.streaming import jobs as streams
from sponsorpulse.streaming import enrichment, growth, totals
from tests.compare import spark_rows


def land_in_files(df, folder, n_files, order):
    """Write ``df`` as ``n_files`` files, one per slice of ``order``, in that order."""
    sliced = df.withColumn("_slice", F.ntile(n_files).over(Window.orderBy(*order)))
    for i in range(1, n_files + 1):
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def batches_of(monkeypatch, module, handler):
    """The size of each micro-batch that reaches a handler."""
    sizes, handle = [], getattr(module, handler)

    def counted(store, batch, *rest):
        sizes.append(batch.count())
        return handle(store, batch, *rest)

    monkeypatch.setattr(module, handler, counted)
    return sizes


def land_small_files(spark, scratch, name, rows, schema):
    """A folder of landed tables in which each row of ``name`` is a file of its own."""
    land_in_files(spark.createDataFrame(rows, schema), table_path(scratch, name), len(rows), [schema.fields[0].name])
    dim = [(i, dt.date(2024, 1, 1), f"Acme{i} Bio", f"Acme{i}") for i in range(5)]
    columns = "figi_primary_key long, start_date date, nct_source_name string, linkedin_source_name string"
    spark.createDataFrame(dim, columns).write.parquet(table_path(scratch, "sponsors"))


def test_daily_totals_take_small_files_together(spark, scratch, monkeypatch):
    """Made-up observations; a limit of one byte still lets one file through at a time."""
    sizes = batches_of(monkeypatch, totals, "apply_changes")
    land_small_files(spark, scratch, "job_counts", [(i, f"Acme{i}", 3, dt.datetime(2024, 1, 2)) for i in range(5)], JOB_COUNTS_SCHEMA)
    assert [r.total_num_jobs for r in streams.stream_jobs_daily_total(spark, scratch).collect()] == [15]
    assert sizes == [5]
    observed = streams.read_stream(spark, scratch, "job_counts", JOB_COUNTS_SCHEMA, bytes_per_trigger=1)
    streams.run_daily_totals(LakeStore(spark, f"{scratch}/store"), observed, f"{scratch}/ck")
    assert sizes == [5, 1, 1, 1, 1, 1]


def test_stream_state_lies_on_disk_and_the_session_keeps_its_settings(spark, scratch):
    """Made-up observations."""
    land_small_files(spark, scratch, "job_counts", [(1, "Acme1", 3, dt.datetime(2024, 1, 2))], JOB_COUNTS_SCHEMA)
    before = [spark.conf.get(name, None) for name in streams.STATE_STORE]
    observed = streams.read_stream(spark, scratch, "job_counts", JOB_COUNTS_SCHEMA)
    streams.run_daily_totals(LakeStore(spark, f"{scratch}/store"), observed, f"{scratch}/ck")
    assert "RocksDBStateStoreProvider" in spark.read.text(f"{scratch}/ck/offsets/0", wholetext=True).first()[0]
    assert [spark.conf.get(name, None) for name in streams.STATE_STORE] == before


def test_growth_takes_small_files_together(spark, scratch, monkeypatch):
    """Made-up observations."""
    sizes = batches_of(monkeypatch, growth, "apply_changes")
    land_small_files(spark, scratch, "job_counts", [(i, f"Acme{i}", 3, dt.datetime(2024, 1, 2)) for i in range(5)], JOB_COUNTS_SCHEMA)
    assert [r.curr_day_num_jobs for r in streams.stream_jobs_growth(spark, scratch).collect()] == [3] * 5
    assert sizes == [5]


def test_enrichment_takes_small_files_together(spark, scratch, monkeypatch):
    """Made-up responses."""
    sizes = batches_of(monkeypatch, enrichment, "apply_changes")
    rows = [(i, f"Acme{i} Bio", "ADR", dt.datetime(2024, 1, 2), '{"data": []}') for i in range(5)]
    land_small_files(spark, scratch, "security_responses", rows, SECURITY_RESPONSES_SCHEMA)
    assert streams.stream_enrich_sponsors(spark, scratch).count() == 5
    assert sizes == [5]


def test_collection_takes_small_files_together(spark, scratch, monkeypatch):
    """Made-up pages."""
    sizes = batches_of(monkeypatch, streams, "land_pages")
    run = dt.datetime(2024, 1, 2)
    html = '<span class="results-context-header__job-count">7</span>'
    land_small_files(spark, scratch, "job_pages", [(i, f"Acme{i}", run, run, 200, html) for i in range(5)], JOB_PAGES_SCHEMA)
    spark.createDataFrame([], JOB_COUNTS_SCHEMA).write.parquet(table_path(scratch, "job_counts"))
    assert [r.num_jobs for r in streams.stream_collect_job_counts(spark, scratch).collect()] == [7] * 5
    assert sizes == [5]


def test_streamed_enrichment_sends_no_table_to_the_driver(spark, scratch, monkeypatch):
    """Made-up responses.  Joins of a few rows would be broadcast if that were left to Spark."""
    plans = []

    def noting(write):
        def noted(store, *args):
            plans.append(args[-1]._jdf.queryExecution().executedPlan().toString())
            return write(store, *args)

        return noted

    for name in ("stage", "publish_version"):
        monkeypatch.setattr(LakeStore, name, noting(getattr(LakeStore, name)))
    rows = [("Acme Bio", t, dt.datetime(2024, 1, 2), i, '{"data": []}') for i, t in enumerate((securities.ADR, securities.COMMON_STOCK))]
    columns = "lookup_key string, security_type string, requested_at timestamp, response_id long, body string"
    responses = spark.createDataFrame(rows, columns)
    store = LakeStore(spark, f"{scratch}/store")
    store.publish_sponsors(spark.createDataFrame([(1, dt.date(2024, 1, 1), "Acme Bio")], "figi_primary_key long, start_date date, nct_source_name string"))
    changed = securities.parsed_responses(responses).groupBy("lookup_key", "security_type").agg(securities.latest_response())
    for batch in range(2):
        enrichment.apply_changes(store, changed, batch)
    assert [r.linkedin_source_name for r in store.sponsors().collect()] == ['"Acme Bio"']
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_pages_of_one_row_group_are_parsed_by_several_tasks(spark, scratch):
    """Made-up pages of random digits, which compress badly."""
    digits = F.expr("array_join(transform(sequence(1, 3000), i -> sha2(concat(id, ' ', i), 256)), '')")
    landed = spark.range(40).select(
        F.col("id").alias("page_id"),
        F.lit("Acme").alias("linkedin_source_name"),
        F.lit(dt.datetime(2024, 1, 2)).alias("run_ts"),
        F.lit(dt.datetime(2024, 1, 2)).alias("fetched_at"),
        F.lit(200).alias("status"),
        digits.alias("html"),
    )
    landed.coalesce(1).write.parquet(f"{scratch}/pages")
    counts = streams._landed_counts(spark.read.parquet(f"{scratch}/pages"))
    assert counts.count() == 40
    assert counts.select(F.spark_partition_id()).distinct().count() > spark.sparkContext.defaultParallelism


def test_observation_models_survive_a_restart(spark, scratch, sf001):
    jobs = read_table(spark, sf001, "job_counts")
    dim = read_table(spark, sf001, "sponsors")
    landing = os.path.join(scratch, "landing")
    # Rows arrive in a scrambled order, so late rows land after newer ones.
    scrambled = jobs.withColumn("_o", F.hash("timestamp", "figi_primary_key", "num_jobs"))
    first, rest = scrambled.where(F.col("_o") % 3 != 0), scrambled.where(F.col("_o") % 3 == 0)
    store = LakeStore(spark, os.path.join(scratch, "store"), base_sponsors=table_path(sf001, "sponsors"))
    land_in_files(first.drop("_o"), landing, 4, ["timestamp"])
    observed = lambda: spark.readStream.schema(JOB_COUNTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    streams.run_daily_totals(store, observed(), os.path.join(scratch, "t"))
    streams.run_growth(store, observed(), os.path.join(scratch, "g"))
    land_in_files(rest.drop("_o"), landing, 3, ["timestamp"])
    streams.run_daily_totals(store, observed(), os.path.join(scratch, "t"))
    streams.run_growth(store, observed(), os.path.join(scratch, "g"))
    totals = spark.table("gold.stream_jobs_daily_total")
    growth = spark.table("silver.stream_jobs_growth")
    assert spark_rows(totals) == spark_rows(metrics.jobs_daily_total(jobs))
    assert spark_rows(growth) == spark_rows(metrics.jobs_growth(jobs, dim))


def test_daily_totals_take_back_capped_sponsors_and_write_changed_days_only(spark, scratch):
    day = lambda d, hour=4: dt.datetime(2024, 1, d, hour, tzinfo=dt.timezone.utc)
    # Made-up observations: a sponsor that is capped late, rows without a key, at last a capped one among them.
    batches = [
        [(1, "a", 5, day(1)), (2, "b", 7, day(1)), (None, "c", 1, day(2)), (2, "b", 8, day(3))],
        [(2, "b", 9, day(3, 5)), (2, "b", None, day(4))],
        [(1, "a", 1000, day(5)), (3, "d", 2, day(1))],
        [(None, "c", 2000, day(9))],
    ]
    store, seen, written = LakeStore(spark, os.path.join(scratch, "store")), [], []
    for i, rows in enumerate(batches):
        seen += rows
        stats = [daily_job_stats(spark.createDataFrame(x, JOB_COUNTS_SCHEMA)) for x in (seen, rows)]
        changed = stats[0].join(stats[1].select(F.col("day").alias("d"), F.col("figi_primary_key").alias("k")), F.expr("day = d AND figi_primary_key <=> k"), "left_semi")
        for _ in range(2 if i == 2 else 1):  # a repeated batch changes nothing
            totals.apply_changes(store, changed, i)
        written.append({r.day.day for r in totals._table(store, totals.TOTALS).where(F.col("batch") == i).collect()})
        assert spark_rows(totals.current_totals(store)) == spark_rows(metrics.jobs_daily_total(spark.createDataFrame(seen, JOB_COUNTS_SCHEMA)))
    assert written == [{1, 2, 3}, {3, 4}, {1, 2, 5}, {1, 2, 3, 4, 5, 9}]


def test_growth_follows_late_rows_and_ignores_newer_days_of_unknown_sponsors(spark, scratch):
    """Made-up observations: late rows, a repeated batch, a sponsor without a row two months ahead."""
    at = lambda month, d: dt.datetime(2024, month, d, 4, tzinfo=dt.timezone.utc)
    dim = [(1, dt.date(2024, 1, 1), "Acme Bio"), (2, dt.date(2024, 1, 1), "Zeta Labs")]
    store = LakeStore(spark, os.path.join(scratch, "store"))
    assert growth.current_growth(store).count() == 0
    dim = store.publish_sponsors(spark.createDataFrame(dim, "figi_primary_key long, start_date date, nct_source_name string"))
    batches = [
        [(1, "a", 5, at(1, 20)), (2, "b", 7, at(1, 19)), (None, "c", 1, at(1, 25))],
        [(9, "x", 3, at(3, 30)), (1, "a", 8, at(1, 2)), (2, "b", None, at(1, 20))],
        [(1, "a", 9, at(1, 20)), (2, "b", 1000, at(2, 10)), (1, "a", 6, at(1, 11))],
    ]
    seen = []
    for i, rows in enumerate(batches):
        seen += rows
        everything = spark.createDataFrame(seen, JOB_COUNTS_SCHEMA)
        touched = daily_job_stats(spark.createDataFrame(rows, JOB_COUNTS_SCHEMA)).select(F.col("day").alias("d"), F.col("figi_primary_key").alias("k"))
        changed = daily_job_stats(everything).join(touched, F.expr("day = d AND figi_primary_key <=> k"), "left_semi")
        for _ in range(2 if i == 1 else 1):
            growth.apply_changes(store, changed, i)
        assert spark_rows(growth.current_growth(store)) == spark_rows(metrics.jobs_growth(everything, dim))


def test_enrichment_stream_equals_one_pass(spark, scratch, sf001):
    responses = read_table(spark, sf001, "security_responses")
    landing = os.path.join(scratch, "responses")
    land_in_files(responses, landing, 5, ["requested_at"])
    store = LakeStore(spark, os.path.join(scratch, "store"), base_sponsors=table_path(sf001, "sponsors"))
    stream = spark.readStream.schema(SECURITY_RESPONSES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    streams.run_enrichment(store, stream, os.path.join(scratch, "ck"))
    expected = securities.enrich_sponsors(read_table(spark, sf001, "sponsors"), responses)
    assert spark_rows(store.sponsors()) == spark_rows(expected)
    # Replaying from the checkpoint changes nothing.
    stream = spark.readStream.schema(SECURITY_RESPONSES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    streams.run_enrichment(store, stream, os.path.join(scratch, "ck"))
    assert spark_rows(store.sponsors()) == spark_rows(expected)


def test_a_later_response_revises_a_streamed_decision(spark, scratch):
    """Made-up sponsors and responses: two rows share a key, and a hit follows two empty answers."""
    start = dt.date(2024, 1, 1)
    rows = [(1, start, "Acme Bio"), (1, start, "Zeta Labs"), (2, start, "Omega Pharma")]
    dim = spark.createDataFrame(rows, "figi_primary_key long, start_date date, nct_source_name string")
    store = LakeStore(spark, os.path.join(scratch, "store"))
    dim = store.publish_sponsors(dim)
    hit = '{"data": [{"figi": "F1", "name": "ACME", "ticker": "ACM"}]}'
    answers = [("Acme Bio", '{"data": []}', hit), ("Zeta Labs", None, '{"data": []}')]
    landing = os.path.join(scratch, "responses")
    for turn in (0, 1):
        at = dt.datetime(2024, 1, 2 + turn)
        landed = [
            (100 * turn + 10 * i + j, key, kind, at, bodies[turn])
            for i, (key, *bodies) in enumerate(answers)
            for j, kind in enumerate(("ADR", "Common Stock"))
        ]
        spark.createDataFrame(landed, SECURITY_RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SECURITY_RESPONSES_SCHEMA).parquet(landing)
        streams.run_enrichment(store, stream, os.path.join(scratch, "ck"))
    expected = securities.enrich_sponsors(dim, spark.read.parquet(landing))
    assert spark_rows(store.sponsors()) == spark_rows(expected)
    assert store.sponsors().where("ticker = 'ACM'").count() == 1


def test_streamed_enrichment_leaves_other_writers_rows_alone(spark, scratch):
    """Made-up sponsors and responses: a decided row is repaired by hand, then an unrelated answer lands."""
    start = dt.date(2024, 1, 1)
    rows = [(1, start, "Acme Bio"), (2, start, "Zeta Labs")]
    store = LakeStore(spark, os.path.join(scratch, "store"))
    store.publish_sponsors(spark.createDataFrame(rows, "figi_primary_key long, start_date date, nct_source_name string"))
    landing = os.path.join(scratch, "responses")

    def land(response_id, key, body):
        row = (response_id, key, "ADR", dt.datetime(2024, 1, 1 + response_id), body)
        spark.createDataFrame([row], SECURITY_RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        streams.run_enrichment(store, spark.readStream.schema(SECURITY_RESPONSES_SCHEMA).parquet(landing), os.path.join(scratch, "ck"))
        return {r.figi_primary_key: r.ticker for r in store.sponsors().collect()}

    assert land(1, "Acme Bio", '{"data": [{"figi": "F1", "ticker": "ACM"}]}') == {1: "ACM", 2: None}
    store.publish_sponsors(store.sponsors().withColumn("ticker", F.expr("if(figi_primary_key = 1, 'ACME', ticker)")))
    assert land(2, "Zeta Labs", '{"data": [{"figi": "F2", "ticker": "ZET"}]}') == {1: "ACME", 2: "ZET"}
    assert land(3, "Acme Bio", '{"data": [{"figi": "F3", "ticker": "NEW"}]}') == {1: "NEW", 2: "ZET"}

import datetime as dt
import os

from pyspark.sql import functions as F

from sponsorpulse.operators import forecasts, signals
from sponsorpulse.sources.tables import read_table

FIRST = dt.date(2024, 1, 1)


def made_up_panel(spark, series):
    """A daily panel from lists of counts that all end on the same day."""
    longest = max(map(len, series.values()))
    rows = [(key, FIRST + dt.timedelta(days=longest - len(counts) + i), n) for key, counts in series.items() for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "figi_primary_key long, day date, num_jobs long").repartition(3)


def forecast(panel):
    return {(r.figi_primary_key, r.day): (r.num_jobs, r.forecast_num_jobs) for r in forecasts.hiring_forecast(panel).collect()}


def test_levels_short_series_and_the_span_that_did_best(spark):
    # Sponsor 1 moves to a new level every 10 days, so only the shortest span follows it.
    steps = [100 * (i // 10) for i in range(120)]
    found = forecast(made_up_panel(spark, {1: steps, 2: [7] * 120, 3: [5] * 30, 4: [9], 5: [-4] * 31}))
    newest = FIRST + dt.timedelta(days=119)
    days = {key: sorted((day - newest).days for k, day in found if k == key) for key in range(1, 6)}
    assert days == {1: list(range(-29, 31)), 2: list(range(-29, 31)), 3: list(range(1, 31)), 4: list(range(1, 31)), 5: list(range(-29, 31))}
    at = lambda key, ahead: found[key, newest + dt.timedelta(days=ahead)]
    assert at(1, -29) == (900, 800) and at(1, 0) == (1100, 800) and at(1, 30) == (None, 1100)
    assert at(2, 0) == (7, 7) and at(3, 1) == (None, 5) and at(4, 30) == (None, 9) and at(5, 0) == (-4, 0)


def test_backtest_beats_the_last_count_and_ignores_what_came_later(spark, sf001):
    counts = read_table(spark, sf001, "job_counts")
    panel = signals.daily_job_panel(counts)
    found = forecast(panel)
    newest = panel.agg(F.max("day")).first()[0]
    origin = newest - dt.timedelta(days=30)
    last = {r.figi_primary_key: r.num_jobs for r in panel.where(F.col("day") == F.lit(origin)).collect()}
    past = {at: pair for at, pair in found.items() if at[1] <= newest}
    assert past.keys() == {(key, origin + dt.timedelta(days=i)) for key in last for i in range(1, 31)}
    naive = sum(abs(last[key] - seen) for (key, _), (seen, _) in past.items())
    assert sum(abs(guess - seen) for seen, guess in past.values()) <= 0.95 * naive

    later = F.to_date("timestamp") > F.lit(origin)
    other = counts.withColumn("num_jobs", F.when(later, F.col("num_jobs") * 3 + 1).otherwise(F.col("num_jobs")))
    changed = forecast(signals.daily_job_panel(other.union(other)))
    assert all(changed[at][1] == guess for at, (_, guess) in past.items())


def test_no_counts_give_no_forecast(spark):
    assert forecasts.hiring_forecast(spark.createDataFrame([], "figi_primary_key long, day date, num_jobs long")).count() == 0

"""Forecasts of open jobs per sponsor, with a backtest that shows how far to trust them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.sources.staging import staged
from sponsorpulse.sources.tables import KEY

#: Days to forecast, and of the backtest.
HORIZON = 30
#: Numbers of days whose median may serve as a sponsor's level; the second is taken where none was tried yet.
SPANS = (7, 14, 28)


def hiring_forecast(panel: DataFrame, horizon: int = HORIZON, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Open jobs per sponsor on the last and the next ``horizon`` days of a gapless daily series.

    Daily counts are noisy around a level that moves slowly, so the forecast is the median of a
    sponsor's last days.  How many days is learned from all sponsors: the span that did best over the
    ``horizon`` days before the forecast is made.  The last days are forecast as of the day before
    them, from nothing later; a series that begins after that day has no such rows.

    Each sponsor becomes one row of levels and recent counts; the rest works on these.
    """
    age = F.datediff(F.max("day").over(Window.partitionBy(KEY)), F.col("day"))
    recent = panel.withColumn("age", age).where(F.col("age") < 2 * horizon + max(spans))
    made = [0, horizon, 2 * horizon]  # ages of the days on which forecasts are made
    level = lambda at, span: F.median(F.when(F.col("age").between(at, at + span - 1), F.greatest("num_jobs", F.lit(0))))
    levels = [F.struct(F.lit(at).alias("made"), F.lit(span).alias("span"), level(at, span).alias("level")) for at in made for span in spans]
    counts = F.map_from_entries(F.collect_list(F.when(F.col("age") < 2 * horizon, F.struct("age", "num_jobs"))))
    series = recent.groupBy(KEY).agg(F.max("day").alias("newest"), counts.alias("counts"), F.array(*levels).alias("levels"))
    tried = staged(series.select(KEY, "newest", "counts", F.inline("levels")).where(F.col("level").isNotNull()), "job-levels")

    after = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("after")
    past = tried.where(F.col("made") > 0).select("made", "span", "level", "counts", after)
    error = F.sum(F.abs(F.col("level") - F.col("counts")[F.col("made") - F.col("after")])).alias("error")
    errors = past.groupBy("made", "span").agg(error)
    best = errors.groupBy((F.col("made") - horizon).alias("made")).agg(F.min(F.struct("error", "span"))["span"].alias("best"))

    # One row for each day on which forecasts are made.
    chosen = tried.where(F.col("made") <= horizon).join(F.broadcast(best), "made", "left")
    chosen = chosen.where(F.col("span") == F.coalesce("best", F.lit(spans[1]))).select("*", after)
    ahead = F.col("after") - F.col("made")
    return chosen.select(
        KEY, F.date_add("newest", ahead).alias("day"), F.col("counts")[-ahead].alias("num_jobs"), F.col("level").alias("forecast_num_jobs")
    )

import datetime as dt
import itertools
import os

import numpy as np

from sponsorpulse.operators import shifts
from sponsorpulse.plans import jobs
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import read_table


def test_trailing_sponsors_from_sketches_of_two_deliveries(spark, data_root, scratch):
    seen = read_table(spark, os.path.join(data_root, "sf0.1"), "job_counts").select("figi_primary_key", "timestamp")
    store = LakeStore(spark, f"{scratch}/store")
    jobs.trailing_active_sponsors(store, seen.where("minute(timestamp) % 2 = 0"))
    found = {r.day: (r.week_sponsors, r.month_sponsors) for r in jobs.trailing_active_sponsors(store, seen.where("minute(timestamp) % 2 = 1")).collect()}
    on_day: dict[dt.date, set] = {}
    for day, key in seen.selectExpr("to_date(timestamp)", "figi_primary_key").distinct().collect():
        on_day.setdefault(day, set()).add(key)
    assert found.keys() == on_day.keys()
    for day, estimates in found.items():
        for days, estimate in zip((7, 30), estimates):
            exact = len(set().union(*(on_day.get(day - dt.timedelta(days=i), set()) for i in range(1, days + 1))) - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def cost(x: np.ndarray, cuts: list[int]) -> float:
    return sum(((part - part.mean()) ** 2).sum() + 0.5 for part in np.split(x, cuts[1:]))


def test_series_are_cut_at_the_smallest_cost():
    rnd = np.random.default_rng(1)
    for _ in range(50):
        x = rnd.normal(0, 0.3, rnd.integers(6, 14)) + np.repeat(rnd.normal(0, 1, 7), 2)[: 1]
        x[rnd.integers(len(x)) :] += rnd.normal(0, 1)
        every = [[0, *c] for n in range(4) for c in itertools.combinations(range(1, len(x)), n) if min(np.diff([0, *c, len(x)])) >= 3]
        assert np.isclose(cost(x, shifts.cut_series(x, min_days=3)), min(cost(x, c) for c in every))


def test_lasting_shifts_are_found_and_noise_is_not(spark):
    first = dt.date(2024, 1, 1)
    levels = {1: [10] * 30 + [20] * 30, 2: [7] * 60, 3: [5, 6] * 30, 4: [1] * 6 + [90] * 7, 5: [-3] * 7 + [9] * 7}
    rows = [(key, first + dt.timedelta(days=i), n) for key, series in levels.items() for i, n in enumerate(series)]
    panel = spark.createDataFrame(rows, "figi_primary_key long, day date, num_jobs long").repartition(3)
    found = {r.figi_primary_key: (r.shift_day, r.num_days, round(r.growth, 6)) for r in shifts.hiring_shifts(panel).collect()}
    assert found == {1: (dt.date(2024, 1, 31), 30, round(21 / 11 - 1, 6)), 5: (dt.date(2024, 1, 8), 7, 9.0)}

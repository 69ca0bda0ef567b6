import datetime as dt
import os
from collections import Counter

from sponsorpulse.operators import repair, versions
from sponsorpulse.sources.tables import SPONSOR_COLUMNS, read_table


def test_changes_replayed_on_the_first_version_give_every_later_one(spark, data_root):
    for folder in ("sf0.01", "odd"):
        table = read_table(spark, os.path.join(data_root, folder), "sponsor_versions").cache()
        stamps = sorted(r[0] for r in table.select("published_at").distinct().collect())
        changes: dict = {}
        for r in versions.sponsor_changes(table).collect():
            changes.setdefault(r.published_at, []).append(r)
        assert stamps[0] not in changes and set(changes) < set(stamps)
        reduced = {s: {} for s in stamps}
        for row in table.collect():
            reduced[row.published_at].setdefault((row.figi_primary_key, row.nct_source_name), []).append(row)
        state = None
        for stamp in stamps:
            if state is None or stamp == stamps[-1]:
                own = repair.repair_sponsors(table.where(table.published_at == stamp).drop("published_at")).collect()
                expected = {(r.figi_primary_key, r.nct_source_name): tuple(r[c] for c in SPONSOR_COLUMNS) for r in own}
            state = state or dict(expected)
            for r in changes.get(stamp, []):
                key, values = (r.figi_primary_key, r.nct_source_name), tuple(r[c] for c in SPONSOR_COLUMNS)
                if r.change == "changed":
                    assert r.changed_columns == [c for c, a, b in zip(SPONSOR_COLUMNS, state[key], values) if a != b] != []
                assert (key in state) == (r.change != "added")
                if r.change == "removed":
                    assert {*values} <= {None, *key}
                    del state[key]
                else:
                    state[key] = values
            assert state.keys() == reduced[stamp].keys()
        assert state == expected


def test_observations_know_nothing_published_later(spark):
    stamps = spark.createDataFrame(
        [(1, "2024-01-01 10:00:00", "A", None), (1, "2024-01-01 10:30:00", "B", "b"), (1, "2024-03-01 00:00:00", "C", None)],
        "figi_primary_key long, at string, nct_source_name string, ticker string",
    ).selectExpr("*", "CAST(at AS TIMESTAMP) AS published_at", "CAST(NULL AS DATE) AS end_date", "nct_source_name AS linkedin_source_name")
    times = ["2024-01-01 09:59:59", "2024-01-01 10:00:00", "2024-01-01 10:29:59", "2024-01-01 10:30:00", "2024-02-29 23:59:59", "2024-03-01 00:00:00"]
    seen = spark.createDataFrame([(key, 5, t) for key in (1, 2, None) for t in times], "figi_primary_key long, num_jobs long, at string")
    seen = seen.selectExpr("figi_primary_key", "num_jobs", "CAST(at AS TIMESTAMP) AS timestamp")
    found = versions.point_in_time_observations(seen, stamps).orderBy("timestamp").collect()
    assert [r.nct_source_name for r in found if r.figi_primary_key == 1] == [None, "A", "A", "B", "B", "C"]
    assert {r.state for r in found if r.figi_primary_key != 1} == {None} and len(found) == 18


def test_observations_of_weeks_meet_their_versions_without_a_copy_on_every_machine(spark):
    """Made-up sponsors, seen twice a day around 1970 and published now and then, some rows repeated or without a key."""
    hour = lambda h: dt.datetime(1969, 12, 20, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    published = [(key, hour(h), f"{key} at {h}") for key, step in ((1, 5), (2, 100), (3, 24 * 7)) for h in range(40, 700, step)] * 2
    stamps = spark.createDataFrame(published, "figi_primary_key long, published_at timestamp, nct_source_name string")
    stamps = stamps.selectExpr("*", "CAST(NULL AS STRING) AS ticker", "CAST(NULL AS DATE) AS end_date", "nct_source_name AS linkedin_source_name")
    observed = [(key, hour(h)) for key in (1, 2, 3, 4, None) for h in range(0, 900, 12)] * 2
    found = versions.point_in_time_observations(spark.createDataFrame(observed, "figi_primary_key long, timestamp timestamp"), stamps)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    last = lambda key, at: max(((p, name) for k, p, name in published if k == key and p <= at), default=(None, None))[1]
    rows = found.selectExpr("figi_primary_key", "unix_seconds(timestamp)", "nct_source_name").collect()
    assert Counter(map(tuple, rows)) == Counter((key, int(at.timestamp()), last(key, at)) for key, at in observed)

import datetime as dt
from collections import defaultdict
from statistics import mean

from sponsorpulse.operators import signals


def generated_rows(plan) -> int:
    """Rows that a finished plan made by copying others."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return generated_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return generated_rows(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == "Generate" else 0
    return own + sum(generated_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_hiring_around_completion_copies_only_completions_near_the_counts(spark):
    """Made-up counts around 1970 with gaps, nulls and repeats; most trials were completed long before or after."""
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n)
    near, far = [-141, -140, -3, 0, 40, 191, 192], [*range(-9000, -8900), *range(9000, 9100)]
    studies = [(source, day(n)) for source in ("A", "B", "C", "D") for n in near + far] * 2 + [("A", None), (None, day(0))]
    studies = spark.createDataFrame(studies, "source string, primary_completion_date date").selectExpr("*", "'Phase 3' AS phase", "'INDUSTRY' AS source_class")
    keys = [(1, "A"), (2, "A"), (2, "B"), (3, "C"), (4, "D"), (None, "A"), (1, "A"), (5, None)]
    counts = [(key, (key or 7) * 10 + n * n % 37, n) for key in (1, 2, 3, None) for n in range(-50, 102) if n % (key or 1) == 0]
    counts += [(1, None, 5), (1, 3, 10), (1, 90, 10), (3, 1000, 7), *[(4, 0, n) for n in range(-50, 50)]]
    rows = [(key, jobs, dt.datetime(1970, 1, 1, 23, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)) for key, jobs, n in counts]
    job_counts = spark.createDataFrame(rows, "figi_primary_key long, num_jobs long, timestamp timestamp")
    found = signals.hiring_around_completion(studies, spark.createDataFrame(keys, "figi_primary_key long, nct_source_name string"), job_counts)

    levels, weeks = defaultdict(dict), defaultdict(list)
    for key, jobs, n in counts:
        if jobs is not None:
            levels[key][n] = max(jobs, levels[key].get(n, 0))
    for key, source in {(1, "A"), (2, "A"), (2, "B"), (4, "D")}:  # sponsor 3 reached the cap
        for done in near:
            around = {n - done: level for n, level in levels[key].items() if -91 <= n - done < 91}
            base = mean([level for n, level in around.items() if n < 0] or [0])
            for n, level in around.items():
                if base:
                    weeks[n // 7].append(((source, done, key), level / base))
    expected = {week: (len({event for event, _ in x}), round(mean(index for _, index in x), 9)) for week, x in weeks.items()}
    assert {r.week: (r.num_events, round(r.avg_index, 9)) for r in found.collect()} == expected
    assert generated_rows(found._jdf.queryExecution().executedPlan()) < 182 * len(far)

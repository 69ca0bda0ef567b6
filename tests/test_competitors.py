import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from sponsorpulse.operators import competitors

SCHEMA = "nct_id string, source string, source_class string, phase string, brief_title string"


def brute_force(trials):
    """Similarity of every two titles, from the rows (id, firm, source, words)."""
    n = Counter(word for *_, words in trials for word in words)
    weight = {word: math.log((2 + len(trials)) / (1 + k)) for word, k in n.items()}
    best = {trial[0]: [] for trial in trials}
    for (a, firm, source, ours), (b, other_firm, other_source, theirs) in itertools.permutations(trials, 2):
        total = lambda words: math.fsum(weight[w] for w in words)
        similarity = round(total(ours & theirs) / total(ours | theirs), 6) if ours & theirs else 0
        if firm != other_firm and similarity > 0:
            best[a].append((-similarity, b, other_source))
    return {(a, rank, b, source, -s) for a, found in best.items() for rank, (s, b, source) in enumerate(sorted(found)[:5], 1)}


def test_competitors_equal_a_comparison_of_all_titles(spark):
    """Made-up trials: one title holds a third of them, most of these by one firm."""
    rnd, trials = random.Random(4), []
    for i in range(150):
        firm = "acme bio" if i % 3 == 0 and i % 5 else f"firm{rnd.randrange(6)} labs"
        words = "a study of fever".split() if i % 3 == 0 else ["a", *rnd.choices("study trial fever gout asthma adults éte of 3".split(), k=4), *[f"x{i}"] * rnd.randrange(2)]
        trials.append((f"N{rnd.randrange(10**6):06}{i}", firm, f"{firm.title()}, No. {i}", words))
    rows = [(i, source, "INDUSTRY", "Phase 3", "-".join(words).upper()) for i, _, source, words in trials]
    odd = [("Z1", "Other Co", "INDUSTRY", "Phase 3", "?!"), ("Z2", ".,", "INDUSTRY", "Phase 2/Phase 3", "")]  # no words, but they count as trials
    left_out = [("Y1", None, "INDUSTRY", "Phase 3", "A study"), ("Y2", "[Redacted]", "INDUSTRY", "Phase 3", "A study"), ("Y3", "B", "INDUSTRY", "Phase 3", None), ("Y4", "B", "NIH", "Phase 3", "A study"), ("Y5", "B", "INDUSTRY", "Phase 2", "A study")]
    found = competitors.competing_trials(spark.createDataFrame(rows + odd + left_out, SCHEMA).repartition(3))
    expected = brute_force([(i, firm, source, {w.lower() for w in words}) for i, firm, source, words in trials] + [("Z1", "other co", "", set()), ("Z2", ".,", "", set())])
    assert {tuple(r) for r in found.collect()} == expected


def test_no_trials_have_no_competitors(spark):
    assert competitors.competing_trials(spark.createDataFrame([], SCHEMA)).count() == 0


def test_titles_in_different_blocks_are_compared(spark, monkeypatch):
    """Made-up trials with equal similarities, many of them within one firm."""
    monkeypatch.setattr(competitors, "BLOCK", 16)
    monkeypatch.setattr(competitors, "ROWS", 7)
    monkeypatch.setattr(competitors, "NEAR", 8)
    rnd = random.Random(5)
    trials = [(f"N{i:03}", firm := f"firm{rnd.randrange(3)} labs", firm, {"study", *rnd.choices("fever gout asthma adults of with 3 4 5".split(), k=3), *[f"x{i}"] * (i % 2)}) for i in range(90)]
    rows = [(i, source, "INDUSTRY", "Phase 3", " ".join(words)) for i, _, source, words in trials]
    assert {tuple(r) for r in competitors.competing_trials(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_force(trials)


def test_titles_meet_only_those_that_can_be_among_their_best(spark, monkeypatch):
    """Made-up trials of 40 diseases, with a drug and a few words that all titles have: comparisons grow with a disease's trials."""
    compared = []
    meetings = competitors._meetings
    monkeypatch.setattr(competitors, "NEAR", 64)
    monkeypatch.setattr(competitors, "_meetings", lambda *args: compared.append(meetings(*args)) or compared[-1])
    trials = [(f"N{i:04}", f"firm{i % 7} labs", f"firm{i % 7} labs", {"a", "study", "of", "in", f"drug{i // 2}", f"disease{i % 40}", f"type{i % 3}"}) for i in range(1600)]
    rows = [(i, source, "INDUSTRY", "Phase 3", " ".join(sorted(words))) for i, _, source, words in trials]
    found = competitors.competing_trials(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in found.where("nct_id < 'N0040'").collect()} == {r for r in brute_force(trials) if r[0] < "N0040"}
    pairs = compared[0].groupBy("group").agg(F.count_if("asks") * F.count("*")).collect()
    assert sum(r[1] for r in pairs) < len(trials) ** 2 / 8


def test_repeated_trials_are_compared_with_all(spark):
    """Made-up trials, one of them landed twice: its words count twice, as does each of them in its total."""
    rows = [("N1", "A Labs", "gout flare"), ("N1", "A Labs", "gout flare"), ("N2", "B Labs", "gout fever"), ("N3", "C Labs", "fever asthma")]
    found = competitors.competing_trials(spark.createDataFrame([(i, source, "INDUSTRY", "Phase 3", title) for i, source, title in rows], SCHEMA))
    assert {r[:3] + r[4:] for r in map(tuple, found.collect())} == {("N1", 1, "N2", 0.140281), ("N2", 1, "N3", 0.315465), ("N2", 2, "N1", 0.140281), ("N3", 1, "N2", 0.315465)}

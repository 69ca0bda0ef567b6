"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from sponsorpulse.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :])


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    """word -> (form, root, n, n_near, form_n), all pairs compared."""
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("block_letters", [1 << 19, 400])  # one block, and blocks that are dealt into parts
def test_variants_match_all_pairs(spark, block_letters):
    rnd = random.Random(1)
    counts = {"".join(rnd.choices("abé", k=rnd.randint(7, 9))): 2 + rnd.randrange(3) for _ in range(250)}
    counts |= {"colour" + end: n for end, n in (("ings", 2000), ("inks", 200), ("ink", 20), ("in", 2))}
    counts |= {"ab" * 300: 2, "ab" * 299 + "a": 30}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [("colouri", 1), ("short", 1), ("short", 1), (None, 1)]
    words = spark.createDataFrame(rows, "word string, n int")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(words, block_letters=block_letters).collect()}
    expected = grouped(counts)
    assert found == expected and expected["colourin"][1] == "colourings"


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ärztinnen ÄRZTINNEN x-Rayscan short colours2colours", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert sorted(tuple(r) for r in spelling.words_of(docs).collect()) == sorted(
        [(1, "Ärztinnen"), (1, "Ärztinnen"), (1, "rayscan"), (1, "colours"), (1, "colours")]
    )
    assert spelling.group_variants(spelling.words_of(docs.limit(0))).count() == 0

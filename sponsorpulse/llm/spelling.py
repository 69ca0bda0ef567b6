"""Spelling variants: words that differ by one letter, each led back to its most frequent form.

The vocabulary is cut into blocks of words with a common beginning or a common ending, and an
FM-index of each block finds the near words of all its words at once.  A single wrong letter lies
in one half of a word, so the other half is matched exactly and the search then goes on across the
faulty half, where it may deviate once.  Words are delimited, so a search starts at the delimiter:
blocks by ending are searched from right to left, blocks by beginning from left to right, which is
the same search over reversed words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse.sources.staging import staged

#: Letters of a word: Latin ones of one byte in Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A near word is the form of another if it is so many times as frequent.
MIN_RATIO = 10
#: Letters that the FM-index of a block holds.
BLOCK_LETTERS = 1 << 19


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word) for every run of at least ``min_length`` letters, A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(f"{LETTERS}{{{min_length},}}"), 0)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


class WordIndex:
    """FM-index of distinct words, searched from the end of a word to its beginning.

    ``codes`` has the letters of all words one after the other, each at least 1; word i ends before
    ``ends[i]``.  Suffixes that share a beginning have consecutive ranks, so a search holds an
    interval of ranks, which the next letter to the left narrows.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray):
        n = len(ends)
        text = np.insert(codes.astype(np.int64), ends, 0)
        self.size = len(text)
        closing = text == 0
        rank = text + n - 1
        rank[closing] = np.arange(n)  # every delimiter ranks by its word, which tells equal endings apart
        width, different = 1, 0
        while different < self.size:
            following = np.append(rank[width:] + 1, np.zeros(min(width, self.size), np.int64))
            both = rank * (self.size + n + int(text.max()) + 2) + following
            order = np.argsort(both, kind="stable")
            fresh = np.append(True, np.diff(both[order]) != 0)
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(fresh) - 1
            different, width = int(fresh.sum()), 2 * width
        self.before = text[order - 1]
        self.steps = np.sort(self.before * self.size + np.arange(self.size))
        self.starts = np.flatnonzero(self.before == 0)
        self.word_at = (np.cumsum(closing) - closing)[order[self.starts]]
        self.n_words = n

    def left(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Where a bound of an interval moves when ``letter`` is put in front."""
        return np.searchsorted(self.steps, letter * self.size + rank)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(interval, letter, low, high) of every letter found in front of disjoint intervals."""
        sizes = high - low
        of = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        span = int(self.before.max()) + 1
        found = np.unique(of * span + self.before[rows])
        of, letter = found // span, found % span
        of, letter = of[letter > 0], letter[letter > 0]
        return of, letter, self.left(letter, low[of]), self.left(letter, high[of])

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that starts where each search has come to, -1 if none does."""
        at = np.searchsorted(self.starts, low)
        inside = at < len(self.starts)
        inside[inside] = self.starts[at[inside]] < high[inside]
        return np.where(inside, self.word_at[np.minimum(at, len(self.starts) - 1)], -1)


def one_error(index: WordIndex, codes: np.ndarray, ends: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) for all words one letter away from a query and equal in its last ``exact`` letters.

    Queries are given like the words of an index.  An extra or missing letter within a run of equal
    ones counts at the end of the run, so each pair is found once.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    letter = lambda query, place: codes[ends[query] - 1 - place]

    def finished(query: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        done = place == lengths[query]
        words = index.whole_words(low[done], high[done])
        found.append((query[done][words >= 0], words[words >= 0]))
        return query[~done], place[~done], low[~done], high[~done]

    def advanced(query: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        front = letter(query, place)
        low, high = index.left(front, low), index.left(front, high)
        some = low < high
        return query[some], place[some] + 1, low[some], high[some]

    none = np.zeros(0, np.int64)
    strayed = (none, none, none, none)
    query = np.arange(len(ends))
    place, low, high = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64), np.full(len(ends), index.n_words)
    while len(query) or len(strayed[0]):
        strayed = advanced(*strayed)
        late = place >= exact[query]
        q, at, lo, hi = query[late], place[late], low[late], high[late]
        if len(q):
            starts, first, which = np.unique(lo, return_index=True, return_inverse=True)
            of, put, put_low, put_high = index.branches(starts, hi[first])
            begin = np.searchsorted(of, np.arange(len(starts) + 1))
            n = np.diff(begin)[which]
            row = np.repeat(np.arange(len(q)), n)
            branch = np.arange(len(row)) - np.repeat(np.cumsum(n) - n - begin[which], n)
            open_end = at == lengths[q]
            wanted = np.where(open_end, 0, letter(q, np.minimum(at, lengths[q] - 1)))
            other = put[branch] != wanted[row]
            row, branch = row[other], branch[other]
            replaced = ~open_end[row]
            behind = np.where(at + 1 < lengths[q], letter(q, np.minimum(at + 1, lengths[q] - 1)), 0)
            left_out = ~open_end & (behind != wanted)
            new = [
                (q[row], at[row], put_low[branch], put_high[branch]),
                (q[row][replaced], at[row][replaced] + 1, put_low[branch][replaced], put_high[branch][replaced]),
                (q[left_out], at[left_out] + 1, lo[left_out], hi[left_out]),
            ]
            strayed = tuple(np.concatenate(x) for x in zip(strayed, *new))
        strayed = finished(*strayed)
        going = place < lengths[query]
        query, place, low, high = advanced(query[going], place[going], low[going], high[going])
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (none, none)


def _letters(words: pa.Array, backwards: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code points of all words, end of each, length of each)."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    text = "".join((pc.utf8_reverse(words) if backwards else words).to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64), np.cumsum(lengths), lengths


def _same_beginning(a: tuple, b: tuple, i: np.ndarray, j: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether word i of ``a`` and word j of ``b`` agree in so many first letters."""
    same, todo, at = np.ones(len(i), bool), np.arange(len(i)), 0
    while len(todo := todo[(length[todo] > at) & same[todo]]):
        x, y = i[todo], j[todo]
        inside = b[2][y] > at
        same[todo] = inside & (a[0][a[1][x] - a[2][x] + at] == b[0][np.minimum(b[1][y] - b[2][y] + at, len(b[0]) - 1)])
        at += 1
    return same


def near_words(known: pa.Table, sought: pa.Table, by_ending: bool) -> pa.Table:
    """Per sought (word, n): how many known words are one letter away, and the most frequent of them.

    With ``by_ending`` these are the words that share the second half of the sought one but not the
    first, else those that share the first half.
    """
    names = pc.cast(known["word"].combine_chunks(), pa.string())
    queries = pc.cast(sought["word"].combine_chunks(), pa.string())
    a, b = _letters(queries, not by_ending), _letters(names, not by_ending)
    alphabet = np.unique(np.concatenate([a[0], b[0]]))
    index = WordIndex(np.searchsorted(alphabet, b[0]) + 1, b[1])
    half = a[2] // 2
    query, word = one_error(index, np.searchsorted(alphabet, a[0]) + 1, a[1], a[2], a[2] - half if by_ending else half)
    if by_ending:
        other = ~_same_beginning(a, b, query, word, half[query])
        query, word = query[other], word[other]
    counts = known["n"].to_numpy()
    place = np.empty(len(names), np.int64)
    place[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
    order = np.lexsort((place[word], -counts[word], query))
    query, word = query[order], word[order]
    n_near = np.bincount(query, minlength=len(queries))
    best = np.full(len(queries), -1)
    best[query[::-1]] = word[::-1]
    near = names.take(pa.array(best, mask=best < 0))
    near_n = pa.array(counts[best], pa.int64(), mask=best < 0)
    return pa.table({"word": queries, "n": sought["n"], "n_near": pa.array(n_near, pa.int64()), "near": near, "near_n": near_n})


def _near_counts(words: DataFrame, min_length: int, block_letters: int) -> DataFrame:
    """(word, n, n_near, near, near_n) in two rows or more for each word, one for each block that it was sought in.

    Blocks come from hashes of the letters that near words have in common at least.  A block with
    too many letters is dealt into parts and each part is sought in all others.  The sizes of the
    blocks, one row for every ``block_letters`` of the vocabulary, are broadcast.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    n_blocks = F.lit(-(-letters // block_letters) or 1)
    begin, end = min_length // 2, min_length - min_length // 2
    sides = F.array(
        F.struct(F.lit(False).alias("by_ending"), F.substring("word", 1, begin).alias("common")),
        F.struct(F.lit(True).alias("by_ending"), F.substring("word", -end, end).alias("common")),
    )
    sided = words.select("word", "n", F.explode(sides).alias("side"))
    sided = sided.select("word", "n", "side.by_ending", F.pmod(F.xxhash64("side.common"), n_blocks).alias("block"))
    parts = F.ceil(F.sum(F.length("word")) / block_letters).alias("parts")
    sizes = sided.groupBy("by_ending", "block").agg(parts)
    own, every = F.pmod(F.xxhash64("word"), "parts"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    meets = F.array_union(
        F.transform(every, lambda x: F.struct(own.alias("known"), x.alias("sought"))),
        F.transform(every, lambda x: F.struct(x.alias("known"), own.alias("sought"))),
    )
    dealt = sided.join(F.broadcast(sizes), ["by_ending", "block"]).select("by_ending", "block", F.explode(meets).alias("meet"), own.alias("part"), "word", "n")
    dealt = dealt.select("by_ending", "block", "meet.known", "meet.sought", "part", "word", "n")

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        by_ending, _, known, sought = (k.as_py() for k in key)
        of = lambda part: rows.filter(pc.equal(rows["part"], part))
        return near_words(of(known), of(sought), by_ending)

    groups = dealt.groupBy("by_ending", "block", "known", "sought")
    return groups.applyInArrow(run, "word string, n long, n_near long, near string, near_n long")


def group_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
    block_letters: int = BLOCK_LETTERS,
) -> DataFrame:
    """Per distinct word: word, form, root, n, n_near and form_n.

    ``words`` has a row for every occurrence of a ``word``; shorter, rarer and null words are left
    out.  Two words are near if one letter is put in, left out or replaced.  ``n_near`` counts the
    near words of a word.  Its ``form`` is the most frequent of them, the first in code-point order
    of equally frequent ones, if it is ``min_ratio`` times as frequent, else null; ``root`` is where
    the forms of forms end, the word itself if it has none.  An empty table gives an empty result.
    """
    if min_length < 2 or min_ratio < 2:
        raise ValueError("min_length and min_ratio start at 2")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = staged(counted, "vocabulary")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rarer"), "near"))).alias("best")
    near = _near_counts(counted, min_length, block_letters).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best)
    enough = -F.col("best.rarer") >= min_ratio * F.col("n")
    form, form_n = F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.rarer")).alias("form_n")
    formed = staged(near.select("word", form, "n", "n_near", form_n), "forms")
    # Every form is min_ratio times as frequent as the word before, which bounds the steps to a root.
    steps, most = 0, formed.agg(F.max("n")).first()[0] or 0
    while min_count * min_ratio ** (steps + 1) <= most:
        steps += 1
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(max(0, steps - 1).bit_length()):
        further = roots.select(F.col("word").alias("of"), F.col("root").alias("further"))
        roots = staged(roots.join(further, roots["root"] == further["of"], "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

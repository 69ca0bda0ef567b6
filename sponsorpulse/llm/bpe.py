"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pre-tokens by this pattern, without running it as a regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point is looked up in an array of classes, and each class is a transition function of
a small automaton that tells contractions from quotes.  Composing functions is associative, so
the state at every position comes from a prefix scan over whole blocks of texts.  Classes and
states give the boundaries; the slices between them are merged by rank, common ones from a cache.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from sponsorpulse.llm.blocks import text_blocks

VOCABULARY = "byte_bpe_50k.tiktoken"

# Classes of code points.  The letters that can follow an apostrophe in a contraction stand apart.
LETTER, LETTER_E, LETTER_RV, LETTER_L, LETTER_STMD, APOSTROPHE, SPACE, BLANK, NUMBER, OTHER, BREAK = range(11)
# States after a code point.  JOINED: an apostrophe here would belong to the pre-token before it.
FREE, JOINED, QUOTE, QUOTE_RV, QUOTE_L, SHORT, LONG = range(7)

#: Pre-tokens a worker remembers; beyond that it starts anew with the next block.
CACHED = 100_000
#: Longer pre-tokens are merged with a heap.
SHORT_PIECE = 200


@cache
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    category = np.fromiter((ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)), np.uint8, 0x110000)
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[category == ord("L")] = LETTER
    classes[category == ord("N")] = NUMBER
    classes[category == ord("Z")] = BLANK
    classes[[9, 10, 11, 12, 13, 0x85]] = BLANK
    for chars, of in ((" ", SPACE), ("'", APOSTROPHE), ("e", LETTER_E), ("rv", LETTER_RV), ("l", LETTER_L), ("stmd", LETTER_STMD)):
        classes[[ord(c) for c in chars]] = of
    return classes


def _next_state(state: int, of: int) -> int:
    if of in (SPACE, OTHER):
        return JOINED
    if of == APOSTROPHE:
        return JOINED if state in (JOINED, QUOTE) else QUOTE
    after_quote = {(QUOTE, LETTER_STMD): SHORT, (QUOTE, LETTER_RV): QUOTE_RV, (QUOTE, LETTER_L): QUOTE_L}
    return (after_quote | {(QUOTE_RV, LETTER_E): LONG, (QUOTE_L, LETTER_L): LONG}).get((state, of), FREE)


@cache
def transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """(composition, result): the functions that classes and their sequences make.

    Function number c < 11 belongs to class c.  composition[f, g] is "f, then g"; result[f] is the
    state that f leads to from anywhere, or 255 if it depends on the state before.
    """
    found = [tuple(FREE if c == BREAK else _next_state(s, c) for s in range(7)) for c in range(11)]
    number = {f: i for i, f in reversed([*enumerate(found)])}
    table: dict[tuple[int, int], int] = {}
    size = 0
    while size < len(found):
        size = len(found)
        for i in range(size):
            for j in range(size):
                if (i, j) not in table:
                    both = tuple(found[j][s] for s in found[i])
                    if both not in number:
                        number[both] = len(found)
                        found.append(both)
                    table[i, j] = number[both]
    composition = np.array([[table[i, j] for j in range(size)] for i in range(size)], np.uint8)
    return composition, np.array([f[0] if len({*f}) == 1 else 255 for f in found], np.uint8)


def scan_states(classes: np.ndarray) -> np.ndarray:
    """The automaton's state after each position; classes start with a BREAK."""
    composition, result = transition_functions()
    flat, width = composition.ravel(), np.uint16(len(composition))
    functions, reach = classes, 1
    while (states := result[functions]).max(initial=0) == 255:
        functions = np.concatenate([functions[:reach], flat[functions[:-reach] * width + functions[reach:]]])
        reach *= 2
    return states


def boundaries(classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens start; every BREAK counts as one of its own."""
    states = scan_states(classes)
    blank = (classes == SPACE) | (classes == BLANK)
    kind = np.where(blank, BLANK, np.where(classes <= LETTER_STMD, LETTER, np.where(classes == APOSTROPHE, OTHER, classes)))
    starts = np.ones(len(classes), bool)
    changed = kind[1:] != kind[:-1]
    contracted = (states == SHORT) | (states == LONG)
    # A single space belongs to what follows it; a contraction ends where its last letter does.
    starts[1:] = (changed & ((classes[:-1] != SPACE) | (classes[1:] == BREAK))) | (contracted[:-1] & ~blank[1:])
    starts[1:] &= ~contracted[1:]
    starts[:-1] &= states[1:] != LONG
    # The last blank before a word stands apart from the blanks before it.
    starts[:-1] |= blank[:-1] & ~blank[1:] & (classes[1:] != BREAK)
    return np.flatnonzero(starts | (classes == BREAK))


def split_texts(texts: list[str]) -> list[list[str]]:
    """The pre-tokens of each text."""
    joined = "\n" + "\n".join(texts) + "\n"
    classes = code_point_classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    breaks = np.cumsum([0, *(len(t) + 1 for t in texts)])
    classes[breaks] = BREAK
    cuts = boundaries(classes)
    at = np.searchsorted(cuts, breaks).tolist()
    cuts = cuts.tolist()
    pieces = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
    return [pieces[a + 1 : b] for a, b in zip(at, at[1:])]


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Byte sequences and their ranks from a rank file: a base64 word and a number per line."""
    return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


class PairRanks:
    """Ranks of pairs of token ids, looked up for whole arrays in a few hash tables without chains.

    Pairs whose slot is taken go to the next table, which has as many slots as these few need.
    """

    FACTOR = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        splits = ((ranks.get(w[:i]), ranks.get(w[i:]), rank) for w, rank in ranks.items() for i in range(1, len(w)))
        known = np.array([(a << 32 | b, rank) for a, b, rank in splits if a is not None and b is not None], np.uint64).reshape(-1, 2)
        self.tables = []
        while len(known):
            size = 1 << (4 * len(known)).bit_length()
            pairs, values = np.full(size, ~np.uint64(0)), np.full(size, self.none, np.int32)
            slots = self._slots(known[:, 0], len(self.tables), size)
            pairs[slots], values[slots] = known[:, 0], known[:, 1]
            self.tables.append((pairs, values))
            known = known[pairs[slots] != known[:, 0]]

    def _slots(self, pairs: np.ndarray, table: int, size: int) -> np.ndarray:
        return (pairs * (self.FACTOR + np.uint64(2 * table))) >> np.uint64(65 - size.bit_length())

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        found = np.full(len(pairs), self.none, np.int64)
        for i, (known, values) in enumerate(self.tables):
            slots = self._slots(pairs, i, len(known))
            found = np.where(known[slots] == pairs, values[slots], found)
        return found


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int], pair_ranks: PairRanks) -> list[bytes]:
    """Token ids of pre-tokens, packed as 32-bit numbers.

    In every pre-token the neighbours of lowest rank are joined, the first ones among equals, until
    none has a rank.  Each round does one such step for all pre-tokens at once.
    """
    of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    ids = of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    none = pair_ranks.none

    def ranked(left: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that start at these places; there is no pair across pre-tokens."""
        right = np.minimum(left + 1, len(ids) - 1)
        return np.where((owner[left] == owner[right]) & (left < right), pair_ranks(ids[left], ids[right]), none)

    rank = ranked(np.arange(len(ids)))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(ids):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.minimum.reduceat((rank << 32) | np.arange(len(ids)), first)
        joins = (lowest >> 32) < none
        going = np.repeat(joins, np.diff(first, append=len(ids)))
        done.append((owner[~going], ids[~going]))
        at = lowest[joins] & 0xFFFFFFFF
        ids[at] = lowest[joins] >> 32
        going[at + 1] = False
        owner, ids, rank = owner[going], ids[going], rank[going]
        at = np.cumsum(going)[at] - 1
        rank[at] = ranked(at)
        rank[at - 1] = np.where(at > 0, ranked(np.maximum(at - 1, 0)), rank[at - 1])
    owner, ids = (np.concatenate([d[i] for d in done]) for i in (0, 1)) if done else (owner, ids)
    packed = ids[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """The same for one long pre-token, in time n log n: parts are linked by where they end, pairs wait in a heap."""
    n = len(piece)
    end, before = [*range(1, n + 1)], [*range(-1, n - 1)]
    waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, i, to = heapq.heappop(waiting)
        middle = end[i]
        if middle <= i or middle >= n or end[middle] != to:
            continue  # one of the two has been joined to another part
        end[i], end[middle] = to, 0
        if to < n:
            before[to] = i
            if (pair := piece[i : end[to]]) in ranks:
                heapq.heappush(waiting, (ranks[pair], i, end[to]))
        if (left := before[i]) >= 0 and (pair := piece[left:to]) in ranks:
            heapq.heappush(waiting, (ranks[pair], left, to))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return np.array(ids, np.int32).tobytes()


class Encoder:
    """Encodes blocks of texts; keeps the ids of pre-tokens it has met, packed as 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pair_ranks = PairRanks(ranks)
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = split_texts(texts)
        if len(self.known) > CACHED:
            self.known = {}
        new = [*{piece for pieces in split for piece in pieces}.difference(self.known)]
        spelled = [piece.encode("utf-8", "replace") for piece in new]
        short = [i for i, word in enumerate(spelled) if len(word) <= SHORT_PIECE]
        self.known.update(zip([new[i] for i in short], merge_pieces([spelled[i] for i in short], self.ranks, self.pair_ranks)))
        self.known.update((new[i], merge_long(word, self.ranks)) for i, word in enumerate(spelled) if len(word) > SHORT_PIECE)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@cache
def shared_encoder(vocabulary: str) -> Encoder:
    """One encoder per worker and vocabulary."""
    return Encoder(load_ranks(vocabulary))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, ids (array of int) and n_bytes, the length of each document's text in UTF-8.

    ``vocabulary`` is the path of a rank file that every executor has.  Null and empty texts have
    no tokens.  Rows are encoded one by one: repeated rows give repeated results.  The memory of a
    task depends on its longest text, not on the number of rows.
    """
    rows = docs.select(*keep, docs[text_col].alias("__text"))
    out = docs.select(*keep).schema.add("ids", ArrayType(IntegerType())).add("n_bytes", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for block, texts in text_blocks(batches, "__text"):
            packed = encoder(texts)
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            n_bytes = pa.array([len(t.encode("utf-8", "replace")) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], ids, n_bytes], names=out.names)

    return rows.mapInArrow(run, out)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Replace ids and n_bytes by ``decoded``, the bytes of each text.

    The tokens of a block of documents are decoded together and cut where n_bytes says.
    """
    kept = [c for c in tokens.columns if c not in ("ids", "n_bytes")]
    rows = tokens.select(*kept, "ids", "n_bytes")
    out = tokens.select(*kept).schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {i: word for word, i in load_ranks(vocabulary).items()}
        for batch in batches:
            for at in range(0, len(batch), 256):
                block = batch.slice(at, 256)
                text = b"".join(map(words.__getitem__, block.column("ids").flatten().to_numpy().tolist()))
                ends = np.cumsum([0, *block.column("n_bytes").to_pylist()]).tolist()
                if ends[-1] != len(text):
                    raise ValueError(f"{len(text)} bytes decoded where {ends[-1]} were encoded")
                decoded = pa.array([text[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*block.columns[:-2], decoded], names=out.names)

    return rows.mapInArrow(run, out)

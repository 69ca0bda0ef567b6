"""Conversations as training text: turns between markers, with a mask of what a model learns to say.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Markers start with ``<|``, which no role or text
contains any more: where one has ``<``, any number of backslashes and ``|``, it gets one more
backslash.  Taking that away again gives back the original.

The text of many conversations is put together at once: the lengths of all segments give their
places in one buffer, into which markers and contents are copied by computed positions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
#: Whose texts are learned.
LEARNED_ROLE = "assistant"
#: Turns with numbers of the same multiple of this are formatted in one row.
PIECE_TURNS = 4096
#: Bytes that are copied at a time.
COPY_BYTES = 1 << 20

_ESCAPED = re.compile(r"<(\\*)\\\|")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offset of each row and the end); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def _control_bars(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of each ``|`` behind ``<`` and any number of backslashes in the same row."""
    bars = offsets[0] + np.flatnonzero(data[offsets[0] : offsets[-1]] == ord("|"))
    first = offsets[np.searchsorted(offsets, bars, side="right") - 1]
    before = bars - 1
    sliding = np.arange(len(bars))
    while len(sliding := sliding[(before[sliding] >= first[sliding]) & (data[before[sliding]] == ord("\\"))]):
        before[sliding] -= 1
    return bars[(before >= first) & (data[before] == ord("<"))]


def _put(out: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray, bars: np.ndarray) -> None:
    """Copy every row of ``data`` to its place ``at`` in ``out``, with a backslash in front of the ``bars``."""
    shift = at - offsets[:-1] - np.searchsorted(bars, offsets[:-1])
    for low in range(offsets[0], offsets[-1], COPY_BYTES):
        high = min(low + COPY_BYTES, offsets[-1])
        rows = slice(np.searchsorted(offsets, low, side="right") - 1, np.searchsorted(offsets, high))
        lengths = np.diff(np.clip(offsets[rows.start : rows.stop + 1], low, high))
        first, last = np.searchsorted(bars, [low, high])
        escaped = np.zeros(high - low, np.int64)
        escaped[bars[first:last] - low] = 1
        target = np.arange(low, high) + np.repeat(shift[rows], lengths) + first + np.cumsum(escaped)
        out[target] = data[low:high]
        out[target[bars[first:last] - low] - 1] = ord("\\")


def assemble(turns: pa.Table) -> pa.Table:
    """One row for each run of turns with the same conversation and piece."""
    n = turns.num_rows
    conv, piece = (turns.column(c).combine_chunks() for c in ("conv_id", "piece"))
    changed = pc.or_kleene(pc.not_equal(conv[1:], conv[:-1]), pc.not_equal(piece[1:], piece[:-1]))
    heads = np.flatnonzero(np.append(True, changed.to_numpy(zero_copy_only=False)))
    role, text = (_bytes_of(turns.column(c).combine_chunks()) for c in ("role", "text"))
    bars = [_control_bars(*x) for x in (role, text)]
    sizes = [np.diff(offsets) + np.diff(np.searchsorted(b, offsets)) for (_, offsets), b in zip((role, text), bars)]
    constant = lambda marker: np.full(n, len(marker), np.int64)
    segments = np.stack([constant(TURN), sizes[0], constant(TEXT), sizes[1], constant(END)], axis=1)
    ends = np.cumsum(segments).reshape(n, 5)
    starts = ends - segments
    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, np.uint8)
    for column, marker in ((0, TURN), (2, TEXT), (4, END)):
        out[starts[:, column, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    _put(out, starts[:, 1], *role, bars[0])
    _put(out, starts[:, 3], *text, bars[1])
    bounds = np.append(starts[heads, 0], ends[-1, -1])
    formatted = pa.LargeStringArray.from_buffers(len(heads), pa.py_buffer(bounds), buffer)
    learned = np.flatnonzero(pc.fill_null(pc.equal(turns.column("role"), LEARNED_ROLE), False).to_numpy())
    origin = bounds[np.searchsorted(heads, learned, side="right") - 1]
    spans = pa.StructArray.from_arrays([starts[learned, 3] - origin, segments[learned, 3]], names=["start", "length"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, np.append(heads, n)), pa.int32()), spans)
    n_turns = np.diff(np.append(heads, n))
    return pa.table({"conv_id": conv.take(heads), "piece": piece.take(heads), "n_turns": n_turns, "formatted": formatted.cast(pa.string()), "learned": spans})


def _last_head(turns: pa.Table) -> int:
    """Where the last run of turns with one conversation and piece begins."""
    at = turns.num_rows - 1
    last = [turns.column(c)[at] for c in ("conv_id", "piece")]
    other = pc.or_(*(pc.not_equal(turns.column(c), x) for c, x in zip(("conv_id", "piece"), last)))
    others = np.flatnonzero(other.to_numpy())
    return int(others[-1]) + 1 if len(others) else 0


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, piece, n_turns, formatted, learned) of (conv_id, turn, role, text) rows.

    Turns are put in order of ``turn``, those without a number last and those with the same number
    by hashes of role and text; repeated rows stay.  Null roles and texts count as empty, rows
    without a conv_id are left out.  ``learned`` has the (start, length) in bytes of each text of the
    assistant.  An empty table gives an empty result.

    A conversation is one row unless its turn numbers pass PIECE_TURNS; then it goes on in the next
    ``piece``, so that one conversation of any length is spread over many tasks.
    """
    piece = F.coalesce(F.floor(F.col("turn") / PIECE_TURNS), F.lit((1 << 62))).cast("long").alias("piece")
    known = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), piece, "turn", "role", "text")
    in_order = known.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", F.asc_nulls_last("turn"), F.xxhash64("role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # turns of one piece, which the next batch may continue
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            head = _last_head(table)
            if head or (held and any(held[0].column(c)[0] != table.column(c)[0] for c in ("conv_id", "piece"))):
                yield from assemble(pa.concat_tables([*held, table.slice(0, head)])).to_batches()
                held = []
            held.append(table.slice(head))
        if held:
            yield from assemble(pa.concat_tables(held)).to_batches()

    out = "conv_id long, piece long, n_turns long, formatted string, learned array<struct<start: long, length: long>>"
    return in_order.select("conv_id", "piece", "role", "text").mapInArrow(run, out)


def original(escaped: str) -> str:
    """A role or text as it was before it was put between markers."""
    return _ESCAPED.sub(r"<\1|", escaped)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a formatted text."""
    return [(original(role), original(text)) for role, text in _TURNS.findall(formatted)]


def measure(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: one row of sizes and SHA-256 digests for each.

    ``turns_sha256`` covers role and text of each turn, each followed by a line feed, and
    ``loss_sha256`` the texts that are learned, one after the other.  Digests are taken in order, so
    all pieces of a conversation pass through one task, one after the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sums, done = None, None, []
        row = lambda: (conv, sums[0], sums[3].hexdigest(), sums[1], sums[4].hexdigest(), sums[2])
        for batch in batches:
            for conv_id, text, spans in zip(*(batch.column(c) for c in ("conv_id", "formatted", "learned"))):
                if sums is None or conv_id.as_py() != conv:
                    done += [row()] if sums else []
                    conv, sums = conv_id.as_py(), [0, 0, 0, hashlib.sha256(), hashlib.sha256()]
                text = text.as_py()
                turns, data = read_turns(text), text.encode()
                learned = "".join(original(data[s["start"] : s["start"] + s["length"]].decode()) for s in spans.as_py())
                sums[0] += len(turns)
                sums[1] += len(learned)
                sums[2] += len(text)
                sums[3].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                sums[4].update(learned.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
                done = []
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row()], names=names)

    out = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in out.split(", ")]
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "formatted", "learned").mapInArrow(run, out)

"""Formatted conversations: an exact round trip of made-up turns."""

import hashlib
import random

from sponsorpulse.llm import chat


def test_turns_are_read_back_from_the_formatted_text(spark, monkeypatch):
    monkeypatch.setattr(chat, "PIECE_TURNS", 50)
    rnd = random.Random(1)
    # Made-up texts full of the template's own marks.
    text = lambda: rnd.choice([None, "", "é" * 5000, "<|end|>", "<\\|turn|>", "".join(rnd.choices("<|\\>é😀 a", k=rnd.randint(0, 30)))])
    rows = [(conv, turn, rnd.choice(["user", "assistant", None, "<|text|>"]), text()) for conv in range(40) for turn in range(rnd.randint(1, 9))]
    rows += [(99, turn, "assistant", text()) for turn in range(400)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x")], "conv_id long, turn long, role string, text string").repartition(4)
    formatted = chat.format_conversations(turns)
    pieces = formatted.orderBy("conv_id", "piece").collect()
    assert len([p for p in pieces if p.conv_id == 99]) == 8 and len(pieces) == 48
    measured = {r.conv_id: r for r in chat.measure(formatted).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", said or "") for c, _, role, said in rows if c == conv]
        assert [t for p in pieces if p.conv_id == conv for t in chat.read_turns(p.formatted)] == own
        learned = "".join(said for role, said in own if role == "assistant")
        found = measured[conv]
        assert (found.n_turns, found.loss_chars) == (len(own), len(learned))
        assert found.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert found.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()


def test_turns_without_a_number_come_last_and_repeats_stay(spark):
    rows = [(1, None, "user", "c"), (1, 2, "user", "b"), (1, 1, "user", "a"), (1, 2, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    texts = [said for p in chat.format_conversations(turns).orderBy("piece").collect() for _, said in chat.read_turns(p.formatted)]
    assert texts == ["a", "b", "b", "c"]
    assert chat.measure(chat.format_conversations(turns.limit(0))).count() == 0

"""Formatted conversations against a plain version and a round trip.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from recflow.llm import chats
from recflow.llm.chats import FORMATTED_TURN, digest_conversations, format_conversations, unescape

TURNS = "conv_id long, turn long, role string, text string"
PIECES = ["<|end|>", "<|turn|>", "<|", "|", "<", "\\", "\\\\", "é", "한🙂", " ok\n", "", "<\\|", "<|text|>"]


def plain(role: str | None, text: str | None) -> str:
    def escape(part):
        return (part or "").replace("\\", "\\\\").replace("<|", "<\\|")
    return f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>"


def made_up_turns(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    return [(pick.choice([None, 1, 2, 3, 4]), pick.choice([None, *range(9)]), pick.choice([None, "", "user", "assistant", "<|", "|x\\"]),
             pick.choice([None, "".join(pick.choices(PIECES, k=pick.randrange(12)))])) for _ in range(120)]


@pytest.mark.parametrize("record_bytes,step", [(16 << 20, 1 << 20), (60, 7)])
def test_conversations_equal_a_plain_version(spark, monkeypatch, record_bytes, step):
    monkeypatch.setattr(chats, "RECORD_BYTES", record_bytes)
    monkeypatch.setattr(chats, "STEP", step)
    rows = made_up_turns(record_bytes)
    rows += rows[:5]
    records = format_conversations(spark.createDataFrame(rows, TURNS))
    got = {}
    for row in sorted(records.collect(), key=lambda r: r.part):
        found = got.setdefault(row.conv_id, ["", []])
        found[0] += row.formatted
        found[1] += [unescape(row.formatted[s.start:s.start + s.length]) for s in row.learned]
    digests = {row.conv_id: row for row in digest_conversations(records).collect()}
    assert got.keys() == digests.keys() == {row[0] for row in rows}
    for conv_id, (formatted, learned) in got.items():
        turns = sorted((r[1:] for r in rows if r[0] == conv_id), key=lambda t: (t[0] is not None, t[0] or 0, (t[1] or "").encode(), (t[2] or "").encode()))
        assert formatted == "".join(plain(role, text) for _, role, text in turns)
        assert learned == [text or "" for _, role, text in turns if role == "assistant"]
        assert [(unescape(a), unescape(b)) for a, b in FORMATTED_TURN.findall(formatted)] == [(r or "", t or "") for _, r, t in turns]
        said, found = "".join(learned), digests[conv_id]
        assert found.turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns).encode()).hexdigest()
        assert (found.n_turns, found.loss_chars, found.formatted_chars) == (len(turns), len(said), len(formatted))
        assert found.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    mixed = records.repartition(5).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    assert {row.conv_id: row for row in digest_conversations(mixed).collect()} == digests


def test_no_turns_and_long_texts(spark):
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0
    text = "<|é\\" * 1_000_000
    rows = spark.createDataFrame([(1, 0, "assistant", text), (1, 1, "user", text)], TURNS).selectExpr("*", "1 as part", "2 as begins")
    row = digest_conversations(format_conversations(rows)).first()
    assert row.loss_chars == len(text) and row.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()

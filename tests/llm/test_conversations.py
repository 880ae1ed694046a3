"""Repaired conversations against a search over all edits. The turns are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import pytest

pytest.importorskip("ngramkb.llm")

from ngramkb.llm import conversations

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """Price, letters and resulting turns of the best edits, by trying all; ``turns`` have role, text and fault."""
    @lru_cache(None)
    def rest(i: int, last: str, inserts: int) -> tuple:
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        step = lambda price, letter, turn, then: (price + then[0], letter + then[1], turn + then[2])
        new = [r for r in ("user", "assistant") if r[0] in AFTER[last]]
        if inserts < 2:
            found += [step(2, "I", ((r, ""),), rest(i, r[0], inserts + 1)) for r in new]
        if i < len(turns):
            role, text, fault = turns[i]
            found.append(step(3, "D", (), rest(i + 1, last, 0)))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                if role[:1] and role[0] in AFTER[last]:
                    found.append(step(more, "K", ((role, text),), rest(i + 1, role[0], 0)))
                found += [step(2 + more, "R", ((r, text),), rest(i + 1, r[0], 0)) for r in new]
        return min(found, default=(10 ** 6, "", ()))
    return rest(0, "", 0)


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        fault = ("blank" if not text.strip(" \t\n\x0b\f\r") else "duplicate" if (role, text) in seen
                 else "" if text.rstrip(" \t\n\x0b\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    faults = [f for _, _, f in turns]
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, left = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, letters, sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, out = random.Random(4), []
    for conv in [None, *range(60)]:
        roles = ["user", "assistant"] if conv and conv % 2 else ["system", "user", "assistant", None, "tool"]
        for turn in range(rng.choice([1, 3, 6, 40])):
            if rng.random() < 0.9:
                role = rng.choice(roles) if rng.random() < 0.5 else ("user", "assistant")[turn % 2]
                text = rng.choice(["Yes.", "No!\n", " ", None, "cut off", f"number {turn}.", f"word {turn}?", f"long {turn} א."])
                out += [(conv, rng.choice([turn, turn, turn, turn + 1, None]), role, text)] * rng.choice([1, 1, 1, 1, 2])
    return out


@pytest.mark.parametrize("chunk", [3, 16, 1024])
def test_repairs_are_the_cheapest(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK", chunk)
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id bigint, turn int, role string, text string, chunk string, cost int")
    found = conversations.repair(turns.repartition(3))
    digests = {r.conv_id: r.sha256 for r in conversations.transcript_digests(found.turns).collect()}
    nothing = sha256(b"").hexdigest()
    got = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id, nothing)) for r in found.audits.collect()}
    by_conv: dict = {}
    for r in rows:
        by_conv.setdefault(r[0], []).append(r)
    assert got == {conv: expected(own) for conv, own in by_conv.items()}


def test_fix_up_equals_a_full_run():
    rng = random.Random(5)
    for _ in range(300):
        turns = "".join(rng.choice("suaoSUAO0123") for _ in range(rng.randrange(1, 30)))
        end = conversations._level(conversations.costs_of_chunk(turns[::-1], conversations.END))
        begin = conversations.costs_of_chunk(turns, conversations.SPECULATIVE)
        assert conversations.fixed_up(turns, conversations.SPECULATIVE, begin, end) == conversations.costs_of_chunk(turns, end)


def test_no_turns_give_no_rows(spark):
    found = conversations.repair(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert found.audits.count() == found.turns.count() == conversations.transcript_digests(found.turns).count() == 0

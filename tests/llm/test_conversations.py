"""Conversation repair against a search through all edits, on invented chat turns."""

import hashlib
import itertools
import random
import re

import pytest

from emopulse.llm.conversations import repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, step int, number string"
SPACES = " \t\n\x0b\x0c\r"
COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        said = text.rstrip(SPACES)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def all_repairs(turns, marks):
    """Every way to edit the turns, with up to two insertions at each place."""
    choices = []
    for (role, text), mark in zip(turns, marks):
        late = 3 * (mark == "truncated")
        gone = [(4, "D", ())]
        kept = [(late, "K", ((role, text),)), *((3 + late, "R", ((new, text),)) for new in ("user", "assistant"))]
        choices += [INSERTIONS, gone if mark in ("blank", "duplicate") else gone + kept]
    for picked in itertools.product(*choices, INSERTIONS):
        yield sum(p[0] for p in picked), "".join(p[1] for p in picked), [t for p in picked for t in p[2]]


INSERTIONS = [(3 * n, "I" * n, roles) for n in range(3) for roles in itertools.product((("user", ""), ("assistant", "")), repeat=n)]


def expected(rows):
    """``rows`` are ``(turn, role, text)`` in order."""
    turns = [(" " if r is None else r, " " if t is None else t) for _, r, t in rows]
    marks = faults(turns)
    cost, audit, repaired = min((c, a, t) for c, a, t in all_repairs(turns, marks) if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in t)))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (gaps, *(marks.count(m) for m in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def conversations():
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "Well", "so it goes", "", " \n", None, "é. \t", "Fine. "]
    for conv in range(150):
        turns = sorted(rng.sample(range(12), rng.randint(1, 3)))
        yield conv, [(None if i == 0 and conv % 7 == 0 else n, rng.choice(roles), rng.choice(texts)) for i, n in enumerate(turns)]
    yield None, [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")]
    yield 1000, [(0, "assistant", "a."), (1, "assistant", "b."), (2, "user", "c."), (5, "user", "d.")]


def test_equals_a_search_through_all_edits(spark):
    made = dict(conversations())
    rows = [(conv, *turn, 1, "x") for conv, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {conv: expected(turns) for conv, turns in made.items()}


def test_long_conversations_settle_on_the_way(spark):
    # All turns from one side: the best repairs that end with either role differ from the start.
    rows = [(1, n, "user", f"{n}.", 1, "x") for n in range(3000)] + [(2, n, ("user", "assistant")[n % 2], f"{n}.", 1, "x") for n in range(3000)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert edits.columns == ["conv_id", "step", "edit", "role", "text", "turn", "old_role", "fault"]
    got = {r.conv_id: r for r in summarize_repairs(edits).collect()}
    assert (got[1].cost, got[1].audit) == (4500, "KR" * 1500)
    assert (got[2].cost, got[2].audit) == (0, "K" * 3000)


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "", 1, "x"), (1, 0, "user", "", 1, "x")]])
def test_nothing_left(spark, rows):
    got = summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(r.cost, r.audit, r.repaired_sha256) for r in got] == [(8, "DD", hashlib.sha256().hexdigest())][:len(rows)]

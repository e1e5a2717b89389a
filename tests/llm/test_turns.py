"""Repair of conversations against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from quotemill.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, chunk string"
WHITE = " \t\n\x0b\x0c\r"


def table(spark, rows):
    return spark.createDataFrame([(*row, None, "x") for row in rows], SCHEMA)


def expected(rows):
    """The report on one conversation, by keeping the best edits for every state."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]

    def digest(role, text):
        return hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()

    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], digest(*r[1:])))
    seen, faults, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.strip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}

    def offer(best, state, cost, audit, lines):
        if state not in best or (cost, audit) < best[state][:2]:
            best[state] = (cost, audit, lines)

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, audit, lines) in list(best.items()):
                new = due[state]
                offer(best, new, cost + 5, audit + "I", [*lines, full[new] + ":"])
        return best

    best = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults):
        new = {}
        for state, (cost, audit, lines) in with_inserts(best).items():
            offer(new, state, cost + 2, audit + "D", lines)
            if fault in ("blank", "duplicate"):
                continue
            more = 5 * (fault == "truncated")
            initial = role[:1]
            if initial == due[state] or initial == "s" and state == "":
                offer(new, initial, cost + more, audit + "K", [*lines, f"{role}:{text}"])
            offer(new, due[state], cost + 1 + more, audit + "R", [*lines, f"{full[due[state]]}:{text}"])
        best = new
    cost, audit, lines = min(value for state, value in with_inserts(best).items() if state in ("", "a"))
    known = [t for t, *_ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return {**counts, "gaps": gaps, "illegal": illegal, "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def conversation(rng: random.Random, size: int):
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "é.", "more\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(rng.choice([None, *range(size)]), rng.choice(roles), rng.choice(texts) or "") if i % 9 else (i, "user", None) for i in range(size)]


@pytest.mark.parametrize("sizes", [(turns.TURNS_TOGETHER, turns.CHUNK_TURNS), (8, 3)])
def test_repairs_equal_a_full_search(spark, sizes):
    """Also when conversations are cut into chunks of a few turns."""
    rng = random.Random(5)
    made = {i: conversation(rng, rng.choice([1, 2, 5, 12, 40])) for i in range(120)}
    made[500] = [(i, "user", f"{i}, cut off") for i in range(60)] + [(60, "assistant", "So.")]  # costs that never level out
    made[501] = [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(80)]
    made[502] = [(3, "user", "Same.")] * 50
    rows = turns.repairs(table(spark, [(c, *row) for c, rows in made.items() for row in rows]), *sizes).collect()
    assert sorted(r.conv_id for r in rows) == sorted(made)
    for row in rows:
        want = expected(made[row.conv_id])
        assert {c: row[c] for c in want} == want, row.conv_id


def test_repaired_turns_are_sound_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hello."), (2, 0, "user", "")]
    left = sorted((r.conv_id, r.chunk, r.place, r.role, r.text) for r in turns.repaired_turns(table(spark, rows)).collect())
    assert [r[3:] for r in left] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello.")]


def test_no_conversations(spark):
    assert turns.repairs(table(spark, [])).count() == 0

"""Conversation repair against a search over all edits; the turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from ledgerline.llm.turn_repair import conversation_audits, repaired_turns

WHITE = " \t\n\x0b\x0c\r"


def expected(turns):
    """Audit of one conversation, of its (turn, role, text) in order, by trying every edit."""
    seen, faults = set(), []
    for _, role, text in turns:
        solid = text.strip(WHITE)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, added):
        """(cost, edits, repaired) of the rest after a turn with the initial ``last``."""
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        nxt = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        if added < 3:
            cost, edits, out = best(i, nxt[0], added + 1)
            ways.append((cost + 2, "I" + edits, (f"{nxt}:", *out)))
        if i < len(turns):
            _, role, text = turns[i]
            cost, edits, out = best(i + 1, last, 0)
            ways.append((cost + 3, "D" + edits, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                cost, edits, out = best(i + 1, nxt[0], 0)
                ways.append((cost + 2 + extra, "R" + edits, (f"{nxt}:{text}", *out)))
                if role[:1] == nxt[0] or (last == "" and role[:1] == "s"):
                    cost, edits, out = best(i + 1, role[:1], 0)
                    ways.append((cost + extra, "K" + edits, (f"{role}:{text}", *out)))
        return min(ways, default=(10**9, "", ()))

    cost, edits, out = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest), out


def made_up(seed, n):
    rng = random.Random(seed)
    out, turn = [], 0
    for _ in range(n):
        turn += rng.choice([1, 1, 1, 3])
        out.append((turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["", " \n", "Yes.", "No", "Why?", f"Reason {turn}.", f"So {turn}", "é!"])))
    return out


@pytest.mark.parametrize("chunk_turns, fixes", [(128, 3), (3, 3), (2, 0)])
def test_audits_equal_a_search_over_all_edits(spark, chunk_turns, fixes):
    conversations = {i: made_up(i, n) for i, n in enumerate([0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 12, 20, 33])}
    conversations[99] = [(i, "system", f"Rule {i}.") for i in range(15)]  # costs before these turns never settle down
    rows = [(c, *t, "x") for c, turns in conversations.items() for t in turns]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in conversation_audits(df, chunk_turns, fixes).collect()}
    wanted = {c: expected(turns) for c, turns in conversations.items() if turns}
    assert found == {c: w[0] for c, w in wanted.items()}
    repaired = {c: [] for c in wanted}
    for r in sorted(repaired_turns(df, chunk_turns, fixes).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    assert repaired == {c: list(w[1]) for c, w in wanted.items()}


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_audits(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (None, None, "user", "So?"), (2, 3, "user", "a" * 3_000_000 + ".")]
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.audit) for r in conversation_audits(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1: (0, 1, 1, 0, "DKDI"), None: (0, 0, 0, 0, "KI"), 2: (0, 0, 0, 0, "KI")}

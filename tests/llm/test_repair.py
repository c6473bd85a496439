"""Conversation repairs against the cheapest of all possible edits."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

pytest.importorskip("keyfold.llm")

from keyfold.llm import repair


def cheapest(turns):
    """(cost, edits) of the cheapest repair, found by trying all edits by cost."""
    heap, bound, found = [(0, "", 0, "")], None, []
    while heap:
        cost, edits, at, state = heapq.heappop(heap)
        if bound is not None and cost > bound:
            break
        if at == len(turns) and state in ("", "a"):
            bound = cost
            found.append(edits)
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
        heapq.heappush(heap, (cost + 3, edits + "I", at, after))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3, edits + "R", at + 1, after))
                if role == after or (role == "s" and not state):
                    heapq.heappush(heap, (cost, edits + "K", at + 1, role))
    return bound, min(found)


def test_search_finds_the_cheapest_and_first_edits():
    rng = random.Random(5)
    for _ in range(1500):
        turns = [(rng.choice("uuaasx"), rng.choice([None] * 4 + ["blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(8))]
        search = repair.Search()
        edits = "".join([search.turn(*t) for t in turns]) + search.finish()
        assert edits == cheapest(turns)[1], turns


def test_long_conversations_leave_memory_as_they_settle():
    rng, search, settled, most = random.Random(6), repair.Search(), 0, 0
    for i in range(20_000):
        settled += len(search.turn(rng.choice("ua"), rng.choice([None, None, "truncated", "blank"])))
        most = max(most, i + 1 - settled)
    assert most < 200


#: Made up: turns with every fault, odd roles, nulls and repeated turn numbers.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Yes."),
    (1, 3, "assistant", "Yes."), (1, 6, "user", "Cut of"), (1, 7, "assistant", "Fine!"),
    (2, None, "assistant", "First."), (2, 5, None, "Who?"), (2, 6, "user", None), (2, 7, "user", " \t"),
    (3, 0, "user", "a."), (3, 1, "user", "b."), (3, 2, "user", "c" * 200_000),
    (4, None, "user", ""),
]


def restated(turns):
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    seen, faults = set(), []
    for _, _, role, text in turns:
        said = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, edits = cheapest([(t[2][:1], f) for t, f in zip(turns, faults)])
    numbers = {t[1] for t in turns if t[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    out, rest = [], list(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else rest.pop(0)[2:]
        if edit != "D":
            last = out[-1][0] if out else ""
            out.append((role if edit == "K" else "assistant" if last == "u" else "user") + ":" + text)
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost,
            edits, digest)


def test_report_matches_a_restatement(spark):
    df = spark.createDataFrame([(*t, "x") for t in TURNS],
                               "conv_id long, turn long, role string, text string, edit string")
    groups = defaultdict(list)
    for conv, *turn in TURNS:
        groups[conv].append(turn)
    found = {r[0]: tuple(r[1:]) for r in repair.repair_report(df.repartition(3)).collect()}
    assert found == {conv: restated(turns) for conv, turns in groups.items()}
    assert repair.repair_report(df.limit(0)).count() == 0

"""Conversation repair, against a search over all edits."""

import hashlib
import heapq
import random
import re

from stratus.llm import conversations

NEXT = {("0", "s"): "1", ("0", "u"): "2", ("1", "u"): "2", ("3", "u"): "2", ("2", "a"): "3"}


def cheapest(turns):
    """Report of one conversation by best-first search; ``turns`` are in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        ends = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "0", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(turns) and state in "03":
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        moves = [(2, "I", i, q, f"{name}:") for q, name in (("u", "user"), ("a", "assistant"))]
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if faults[i] not in ("blank", "duplicate"):
                broken = faults[i] == "truncated"
                moves += [(broken, "K", i + 1, (role or "")[:1], f"{role}:{text}")]
                moves += [(2 + broken, "R", i + 1, q, f"{name}:{text}") for q, name in (("u", "user"), ("a", "assistant"))]
        for more, edit, at, initial, line in moves:
            if (state, initial) in NEXT:
                heapq.heappush(heap, (cost + more, audit + edit, at, NEXT[state, initial], (*out, line)))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [(role or "")[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_PIECE", 5)
    rng, rows, expected = random.Random(5), [], {}
    # Invented turns, with every fault among them.
    texts = ["Hello there.", "How are you?", "Fine!", "It broke off", " \t", "", None, "né.\n"]
    for conv in [*range(120), None]:
        turns = [(rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
        turns += turns[:1] * rng.randint(0, 2)
        rows += [(conv, *turn, "other") for turn in turns]
        key = lambda x: tuple((v is not None, v or type(v)()) if v is not None else (False,) for v in x)
        expected[conv] = cheapest(sorted(turns, key=key))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number string")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table).collect()}
    assert got == expected
    assert conversations.repair_report(table.limit(0)).count() == 0


def test_repaired_turns(spark):
    rows = [("a", 1, "user", "Hi."), ("a", 2, "user", "Yes?"), ("b", 1, "assistant", "Sure.")]
    _, turns = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
    assert [tuple(r) for r in turns.orderBy("conv_id", "place").collect()] == [
        ("a", 0, "K", "user", "Hi."), ("a", 1, "R", "assistant", "Yes?"), ("b", 0, "I", "user", ""), ("b", 1, "K", "assistant", "Sure."),
    ]


def test_a_very_long_conversation():
    signs = "".join("uaUx_s"[i * i % 6] for i in range(100_000))
    cost, audit, roles = conversations.cheapest_edits(signs)
    assert len(audit) == len(roles) and len(audit.replace("I", "")) == len(signs) and cost > 0
    assert re.fullmatch("s?(ua)+", roles.replace("-", ""))

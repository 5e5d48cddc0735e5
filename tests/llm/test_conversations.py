"""Conversation repair against a search through all edits.  All chats are made up for the tests."""

import itertools
import random
import re

import pytest

from sparkmeans.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def faults(messages):
    seen = set()
    for _, role, text in messages:
        written = (text or "").strip(SPACE)
        yield "blank" if not written else "duplicate" if (role, text) in seen else "truncated" if written[-1] not in ".!?" else None
        seen.add((role, text))


def best_repair(messages):
    """The cheapest of all repairs with at most two messages put into each gap, by cost and then audit."""
    own = []
    for fault, (_, role, text) in zip(faults(messages), messages):
        extra = fault == "truncated"
        choices = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            choices += [(0 + extra, "K", [(role, text)])] + [(2 + extra, "R", [(new, text)]) for new in ("user", "assistant")]
        own.append(choices)
    new = [(2 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    steps = [new] + [x for choices in own for x in (choices, new)]
    found = []
    for path in itertools.product(*steps):
        rows = [row for _, _, rows in path for row in rows]
        if SOUND.fullmatch("".join((role or "?")[0] for role, _ in rows)):
            found.append((sum(cost for cost, _, _ in path), "".join(audit for _, audit, _ in path), rows))
    return min(found, key=lambda x: x[:2])


def random_chat(length):
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "Why?", "It goes on", " \n", None, "Yes. "]
    weights = [5, 5, 2, 1, 1]
    return [(random.choice([None, 1, 2, 5]), random.choices(roles, weights)[0], random.choices(texts, [6, 5, 3, 1, 1, 2])[0]) for _ in range(length)]


def test_repairs_are_the_cheapest_with_the_least_audit():
    random.seed(11)
    chats = [random_chat(length) for length in (1, 2, 3) for _ in range(25)]
    for chat, (messages, audit, *counts) in zip(chats, conversations.repaired(chats)):
        cost, least, rows = best_repair(chat)
        assert (counts[-1], audit, messages) == (cost, least, rows), chat
        found = list(faults(chat))
        assert counts[1:4] == [found.count(x) for x in ("blank", "duplicate", "truncated")]


def test_long_chats_repair_alike_alone_and_together():
    random.seed(12)
    chats = [random_chat(length) for length in (1, 700, 3, 40)] + [[(i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3000)]]
    together = list(conversations.repaired(chats))
    assert together == [next(conversations.repaired([chat])) for chat in chats]
    assert together[-1][1] == "K" * 3000 and together[-1][-1] == 0
    for messages, *_ in together:
        assert SOUND.fullmatch("".join(role[0] for role, _ in messages))


@pytest.mark.parametrize("at_once", [1, 20_000])
def test_table_of_conversations(spark, monkeypatch, at_once):
    monkeypatch.setattr(conversations, "MESSAGES_AT_ONCE", at_once)
    rows = [
        ("a", 1, "user", "Hello?"), ("a", 2, "assistant", "Yes."), ("a", 5, "assistant", "Yes."),
        ("b", 2, "assistant", "Late."), ("b", None, "system", "Be brief."), ("b", 1, "user", "Go on"),
        ("c", None, None, None), (None, 3, "user", "No name."), ("a", 7, "user", "Bye."),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id string, turn int, role string, text string, audit string").repartition(3)
    found = {r["conv_id"]: r for r in conversations.repair_conversations(table).collect()}
    assert set(found) == {"a", "b", "c", None}
    counts = lambda key: [found[key][name] for name in conversations.COUNTS]
    assert (found["a"]["audit"], counts("a")) == ("KKDKI", [3, 0, 1, 0, 1, 5])
    assert (found["b"]["audit"], counts("b")) == ("KKK", [0, 0, 0, 1, 0, 1])
    assert (found["c"]["audit"], found["c"]["messages"], counts("c")) == ("D", [], [0, 1, 0, 0, 0, 3])
    assert [m["role"] for m in found[None]["messages"]] == ["user", "assistant"] and found[None]["audit"] == "KI"
    assert conversations.repair_conversations(table.limit(0)).count() == 0

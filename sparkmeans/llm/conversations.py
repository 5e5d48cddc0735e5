"""Repair of chat transcripts with as few edits as possible.

A sound conversation is empty, or has a system message at most and then pairs of a user's message and the
assistant's answer.  Messages are kept, deleted or given another role, and empty ones are inserted.
The audit names the edits in order by their initials: (D)elete, (I)nsert, (K)eep and (R)erole.

Every place between two messages has one node for each state of the grammar, and every edit is an arc.
A pass from the end gives each node its least cost, which leaves the arcs that lie on a cheapest repair.
The audits that start at all nodes are then ranked by their first 1, 2, 4, 8, ... edits: the order by
twice the length follows from the ranks of a node and of the node that its pointer leads to, and pointers
double too.  The ranks choose between repairs of equal cost, and the pointers spell out the chosen one.

Conversations meet in a task one after another.  Each becomes one row of the result, so the longest one
has to fit into a worker's memory, at about 500 bytes a message besides its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmeans.llm.frames import column

WHITE_SPACE = " \t\n\v\f\r"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
OPEN_COST = 1  # for a message that stays although its end is missing
FAR = 1 << 40
MESSAGES_AT_ONCE = 20_000

# States of the grammar: stay empty; the system's message comes next; the user's, in a pair that has to
# come; the assistant's; all pairs are whole, so the end or another user's message may follow.
EMPTY, SYSTEM, USER, ASSISTANT, WHOLE = range(5)
STARTS = (EMPTY, SYSTEM, USER)
# Where the state's own message leads, and that message's initial and role.
FOLLOWING = np.array([EMPTY, USER, ASSISTANT, WHOLE, ASSISTANT])
INITIALS = np.array(["", "s", "u", "a", "u"])
ROLES = ("", "system", "user", "assistant", "user")
WRITABLE = np.array([False, False, True, True, True])  # system messages are never made up

MESSAGES = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def least_costs(initials: np.ndarray, bad: np.ndarray, unfinished: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cost of the cheapest repair from every node, and the cost of every arc, by place and state.

    A conversation of n messages has n + 1 places; all conversations lie one after another.
    """
    places = np.arange(len(initials)) + np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes + 1) - 1
    arcs = np.full((4, ends[-1] + 1, 5), FAR)
    extra = np.where(unfinished, OPEN_COST, 0)[:, None]
    arcs[0, places] = COSTS["D"]
    arcs[1, :, WRITABLE] = COSTS["I"]
    arcs[2, places] = np.where((initials[:, None] == INITIALS) & ~bad[:, None] & (INITIALS != ""), COSTS["K"] + extra, FAR)
    arcs[3, places] = np.where(WRITABLE & ~bad[:, None], COSTS["R"] + extra, FAR)
    left = np.full((ends[-1] + 1, 5), FAR)
    left[ends, EMPTY] = left[ends, WHOLE] = 0
    by_size = np.argsort(-sizes, kind="stable")
    longer = np.searchsorted(-sizes[by_size], -np.arange(sizes.max() + 1), side="right")
    for step in range(sizes.max() + 1):
        at = ends[by_size[: longer[step]]] - step
        if step:
            after = left[at + 1]
            moved = after[:, FOLLOWING]
            left[at] = np.minimum(after + arcs[0, at], moved + np.minimum(arcs[2, at], arcs[3, at]))
        here = left[at]
        for state in (USER, ASSISTANT, WHOLE, USER):  # inserted messages may follow one another
            here[:, state] = np.minimum(here[:, state], here[:, FOLLOWING[state]] + COSTS["I"])
        left[at] = here
    return left, arcs


def cheapest_audits(initials: np.ndarray, bad: np.ndarray, unfinished: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each conversation its cost; and for all edits in order their conversation, initial, place and state."""
    left, arcs = least_costs(initials, bad, unfinished, sizes)
    n_nodes = left.size
    state = np.tile(np.arange(5), len(left))
    moved = np.arange(n_nodes) - state + FOLLOWING[state]
    nodes = np.arange(n_nodes)
    costs, total = arcs.reshape(4, -1), left.reshape(-1)
    # Arcs of one node have different initials, so the least initial settles where its least audit goes on.
    pointer, rank = nodes.copy(), np.zeros(n_nodes, np.int64)
    for label, target in reversed(list(enumerate((nodes + 5, moved, moved + 5, moved + 5)))):
        target = np.minimum(target, n_nodes - 1)
        cheapest = (total < FAR) & (total > 0) & (costs[label] < FAR) & (costs[label] + total[target] == total)
        if label == 2:  # keeping a message costs nothing, so nodes without a cost left may have such arcs too
            cheapest |= (total == 0) & (costs[label] == 0) & (total[target] == 0)
        pointer[cheapest], rank[cheapest] = target[cheapest], label + 1
    edit, pointers, length = rank, [pointer], (rank > 0).astype(np.int64)
    while (length[pointer] > 0).any():
        length = length + length[pointer]
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    first_places = np.cumsum(sizes + 1) - (sizes + 1)
    starts = first_places[:, None] * 5 + np.array(STARTS)
    chosen = np.lexsort((rank[starts], total[starts]), axis=1)[:, 0]
    start = starts[np.arange(len(sizes)), chosen]
    steps = length[start]
    owner = np.repeat(np.arange(len(sizes)), steps)
    nth = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    node = start[owner]
    for bit, pointer in enumerate(pointers):
        node = np.where(nth >> bit & 1, pointer[node], node)
    return total[start], owner, edit[node], node // 5 - first_places[owner], node % 5


def repaired(conversations: list[list[tuple]]) -> Iterator[tuple]:
    """``(messages, audit, *COUNTS)`` of conversations, given as lists of ``(turn, role, text)`` in order."""
    initials, bad, unfinished, counts = [], [], [], []
    for messages in conversations:
        seen, blank, duplicate, truncated = set(), 0, 0, 0
        for _, role, text in messages:
            written = (text or "").rstrip(WHITE_SPACE)
            is_blank, is_copy = not written, (role, text) in seen
            is_open = not is_blank and not is_copy and written[-1] not in ".!?"
            seen.add((role, text))
            blank, duplicate, truncated = blank + is_blank, duplicate + (is_copy and not is_blank), truncated + is_open
            initials.append((role or "")[:1])
            bad.append(is_blank or is_copy)
            unfinished.append(is_open)
        turns = {turn for turn, _, _ in messages if turn is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        own = initials[len(initials) - len(messages):]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        counts.append((gaps, blank, duplicate, truncated, illegal))
    sizes = np.array([len(m) for m in conversations])
    costs, owner, edits, places, states = cheapest_audits(np.array(initials, "U1"), np.array(bad, bool), np.array(unfinished, bool), sizes)
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1)).tolist()
    edits, places, states = edits.tolist(), places.tolist(), states.tolist()
    for i, messages in enumerate(conversations):
        audit, result = [], []
        for at in range(bounds[i], bounds[i + 1]):
            initial = " DIKR"[edits[at]]
            audit.append(initial)
            if initial == "K":
                result.append(messages[places[at]][1:])
            elif initial != "D":
                result.append((ROLES[states[at]], messages[places[at]][2] if initial == "R" else ""))
        yield result, "".join(audit), *counts[i], int(costs[i])


def repair_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: ``messages`` (role and text), ``audit`` and the columns of ``COUNTS``.

    Messages are taken by turn, those without one first; equal turns by role and text.  Each message's
    first fault counts: ``blank`` without a visible character, ``duplicate`` if role and text came
    earlier, ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``.  Blank messages and duplicates are
    always deleted.  ``gaps`` are missing turns between the first and the last, and ``illegal``
    neighbours are pairs of roles that can't follow each other.  A missing text is blank, a missing role is none
    of the three known ones, and rows without a conversation form one.  Of repairs with equal cost
    the one with the least audit is taken.
    """
    key = turns.schema[conversation].dataType
    schema = T.StructType([T.StructField(conversation, key), T.StructField("messages", MESSAGES), T.StructField("audit", T.StringType()),
                           *[T.StructField(name, T.LongType()) for name in COUNTS]])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list = []
        conversations: list[list[tuple]] = []
        held, types = 0, None

        def flush(n: int) -> pa.RecordBatch:
            columns = [keys[:n], *zip(*repaired(conversations[:n]))]
            del keys[:n], conversations[:n]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], schema.names)

        for batch in batches:
            types = types or [batch.schema.field(0).type, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(),
                              *[pa.int64()] * len(COUNTS)]
            for key, *message in zip(*(c.to_pylist() for c in batch.columns)):
                if not keys or key != keys[-1]:
                    if held >= MESSAGES_AT_ONCE:
                        yield flush(len(keys))
                        held = 0
                    keys.append(key)
                    conversations.append([])
                conversations[-1].append(tuple(message))
                held += 1
        if keys:
            yield flush(len(keys))

    named = turns.select(column(conversation).alias("key"), column(turn).cast("long").alias("turn"),
                         column(role).alias("role"), column(text).alias("text"))
    in_order = named.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text")
    return in_order.mapInArrow(repair, schema)

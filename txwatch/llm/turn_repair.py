"""Repair conversations whose turns were lost, emptied, cut short, repeated or given the wrong role.

A good conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn is kept, given another role or deleted, and empty
turns are inserted, at the least total cost. Among equally cheap repairs the one
whose audit (the first letters of its edits, in order) comes first is taken.

The least cost from every turn and state to the conversation's end is found from the
end backwards. What remains are optimal edits, each leading from one node (a turn and
the state before it) to the next. Nodes are ranked by the first letter of their
audits, then by twice as many letters in each round, from the ranks of the nodes that
doubled pointers reach; the ranks pick each node's edit, and the pointers give every
step of all repairs at once.

A conversation is one row of the result, with its repaired turns, so it has to fit in
a task's memory; conversations are handled in slices of a bounded number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
LEGAL_PAIRS = {"su", "ua", "au"}
TURNS_PER_SLICE = 20_000

# States: 0 before the first turn, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
# The state that a turn of the role due next leads to, and where a kept turn leads by its role's initial.
DUE = (2, 2, 3, 2)
DUE_ROLE = ("user", "user", "assistant", "user")
KEPT = {"s": (1, -1, -1, -1), "u": (2, 2, -1, 2), "a": (-1, -1, 3, -1)}
NEVER = (-1, -1, -1, -1)
#: Costs from each state at the end of a conversation: a missing reply, or a missing exchange, is inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 60
LETTERS = b"DIKR"

REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "turns array<struct<role: string, text: string>>"
)


def _faults(roles: list[str], texts: list[str]) -> list[str]:
    """Each turn's first fault: ``blank``, ``duplicate``, ``truncated`` or none (an empty text)."""
    out, seen = [], set()
    for turn in zip(roles, texts):
        said = turn[1].strip(SPACE)
        if not said:
            out.append("blank")
        elif turn in seen:
            out.append("duplicate")
        else:
            out.append("" if said[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return out


def _costs(kept: list[tuple], faults: list[str]) -> list[tuple]:
    """The least cost to the end of a conversation from each state, before each turn and at the end."""
    after = AT_END
    out = [after]
    for to, fault in zip(reversed(kept), reversed(faults)):
        options = [DELETE + c for c in after]
        if fault != "blank" and fault != "duplicate":
            extra = TRUNCATED if fault else 0
            for s in range(4):
                options[s] = min(options[s], REROLE + extra + after[DUE[s]])
                if to[s] >= 0:
                    options[s] = min(options[s], KEEP + extra + after[to[s]])
        none, system, user, assistant = options
        user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
        after = (min(none, INSERT + user), min(system, INSERT + user), user, assistant)
        out.append(after)
    out.reverse()
    return out


def _edits(costs: np.ndarray, kept: np.ndarray, fixed: np.ndarray, extra: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where each optimal edit leads, by node and letter; -1 where an edit is not optimal.

    All arrays have one row for each turn and each conversation's end (``last``). Node
    ``4 * row + state`` stands before that row's turn.
    """
    rows, states = np.arange(len(costs))[:, None], np.arange(4)
    following = np.minimum(rows + 1, len(costs) - 1)
    due = np.array(DUE)
    turn = ~last[:, None]
    free = turn & ~fixed[:, None]
    options = (  # In the letters' order: delete, insert, keep, give the role that is due.
        (following, states, DELETE, turn),
        (rows, due, INSERT, True),
        (following, kept, KEEP + extra[:, None], free & (kept >= 0)),
        (following, due, REROLE + extra[:, None], free),
    )
    to = [np.where(allowed & (price + costs[row, state] == costs), 4 * row + state, -1) for row, state, price, allowed in options]
    return np.stack([t.reshape(-1) for t in to], axis=1)


def _least_paths(edits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes and letters of the least audit from each start, one after the other, and their numbers."""
    nodes = np.arange(len(edits))
    letter = np.where(edits >= 0, np.arange(1, 5), 9).min(axis=1)
    ends = letter == 9
    rank = np.where(ends, 0, letter)
    hop = np.where(ends, nodes, edits[nodes, np.where(ends, 0, letter - 1)])
    steps = (~ends).astype(np.int64)
    hops = [hop]
    while not ends[hop[starts]].all():
        # Ranks by 2^k letters become ranks by 2^(k+1): an audit's second half is the audit of the node reached.
        rank = np.unique(rank * (len(edits) + 9) + rank[hop], return_inverse=True)[1]
        steps = steps + steps[hop]
        hop = hop[hop]
        hops.append(hop)
    edit = np.where(edits >= 0, np.arange(4) * (len(edits) + 9) + rank[edits], FAR).argmin(axis=1)
    sizes = steps[starts]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    path = np.repeat(starts, sizes)
    for k, hop in enumerate(hops):
        path = np.where(place >> k & 1, hop[path], path)
    return path, edit[path], sizes


def repair(conversations: list[tuple[list, list[str], list[str]]]) -> list[dict]:
    """The report and the repaired turns of each conversation, given as its turn numbers, roles and texts."""
    faults = [_faults(roles, texts) for _, roles, texts in conversations]
    costs, kept, bad = [], [], []
    for (_, roles, _), own in zip(conversations, faults):
        leads = [KEPT.get(r[:1], NEVER) for r in roles]
        costs += _costs(leads, own)
        kept += [*leads, NEVER]
        bad += [*own, "end"]
    bad = np.array(bad)
    last = bad == "end"
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
    edits = _edits(np.array(costs), np.array(kept), (bad == "blank") | (bad == "duplicate"), np.where(bad == "truncated", TRUNCATED, 0), last)
    path, letters, sizes = _least_paths(edits, 4 * starts)
    rows, states, letters = (path // 4).tolist(), (path % 4).tolist(), letters.tolist()
    out, begin = [], 0
    for (turns, roles, texts), own, start, size in zip(conversations, faults, starts.tolist(), sizes.tolist()):
        repaired = []
        for row, state, letter in zip(rows[begin : begin + size], states[begin : begin + size], letters[begin : begin + size]):
            if letter == 1:
                repaired.append({"role": DUE_ROLE[state], "text": ""})
            elif letter:
                repaired.append({"role": roles[row - start] if letter == 2 else DUE_ROLE[state], "text": texts[row - start]})
        known = {t for t in turns if t is not None}
        initials = [r[:1] for r in roles]
        out.append({
            "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: own.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "cost": costs[start][0],
            "audit": bytes(LETTERS[k] for k in letters[begin : begin + size]).decode(),
            "turns": repaired,
        })
        begin += size
    return out


def _slices(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive conversations with about ``TURNS_PER_SLICE`` turns each (one conversation at least)."""
    begin = held = 0
    for i, length in enumerate(lengths):
        held += length
        if held >= TURNS_PER_SLICE:
            yield begin, i + 1
            begin, held = i + 1, 0
    if begin < len(lengths):
        yield begin, len(lengths)


def _report(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["said"]
        offsets = lists.offsets.to_pylist()
        turns, roles, texts = (field.to_pylist() for field in lists.values.flatten())
        for begin, end in _slices([b - a for a, b in zip(offsets, offsets[1:])]):
            spans = [slice(a, b) for a, b in zip(offsets[begin:end], offsets[begin + 1 : end + 1])]
            repaired = repair([(turns[s], roles[s], texts[s]) for s in spans])
            report = [pa.array([r[f.name] for r in repaired], f.type) for f in schema]
            yield pa.RecordBatch.from_arrays([batch["conv_id"].slice(begin, end - begin), *report], ["conv_id", *schema.names])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, the cost and audit of its cheapest repair, and its repaired turns.

    ``turns`` has columns ``conv_id, turn, role, text``; others are ignored. Turns stand
    in the order of ``turn``, nulls first, and equal ones in the order of role and text.
    A null role or text counts as one space; rows with a null ``conv_id`` are one
    conversation. Only roles that start with s, u or a can be kept.

    ``gaps`` counts turn numbers missing between the least and the greatest; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault: no text, role and
    text seen before, no sentence end; ``illegal`` counts neighbours whose roles cannot
    follow each other. ``audit`` has one letter for each edit: Keep, Rerole, Delete, Insert.
    """
    said = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    counts = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = pa.schema([*counts, ("audit", pa.string()), ("turns", pa.list_(turn))])
    conversation = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(lambda batches: _report(batches, schema), f"conv_id {conversation}, {REPORT}")

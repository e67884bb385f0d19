"""Repairs the order of roles in conversations at least cost and renders them for training."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from countvault.llm.lineage import saved

ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn; the others are the role of the last message
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = 1 << 60


def _steps() -> dict[tuple[int, int], tuple[int, int | None, bool]]:
    """For each state and next role: the cost, the role of an empty message put between, whether the turn merges."""
    steps = {}
    for state, follows in FOLLOWS.items():
        for role in range(3):
            if role in follows:
                steps[state, role] = (0, None, False)
            elif role == state:
                steps[state, role] = (MERGE, None, True)
            elif between := [r for r in follows if role in FOLLOWS[r]]:
                steps[state, role] = (INSERT, between[-1], False)
    return steps


STEPS = _steps()


def _costs(role: str | None, row: list[int]) -> tuple[list[int], list[int]]:
    """Least cost of every state after one more turn, and the state it was reached from."""
    best, source = [NEVER] * 4, [START] * 4
    for (state, to), (cost, _, _) in STEPS.items():
        total = row[state] + cost + (0 if role == ROLES[to] else RELABEL)
        if total < best[to]:
            best[to], source[to] = total, state
    return best, source


def passage(roles: list[str | None]) -> list[list[int]]:
    """Least cost from each state before these turns to each state after them."""
    table = []
    for state in range(4):
        row = [0 if s == state else NEVER for s in range(4)]
        for role in roles:
            row = _costs(role, row)[0]
        table.append(row)
    return table


def repair(roles: list[str | None], before: int = START, after: int | None = None) -> list[tuple[str, str | None, bool]]:
    """The cheapest legal reading of the turns: each one's role, an empty message before it, whether it joins the last.

    Of equally cheap readings, that with the earlier role in `ROLES` at the end stays.
    """
    row, sources = [0 if s == before else NEVER for s in range(4)], []
    for role in roles:
        row, source = _costs(role, row)
        sources.append(source)
    state = min(range(4), key=row.__getitem__) if after is None else after
    turns = []
    for source in reversed(sources):
        _, inserted, merged = STEPS[source[state], state]
        turns.append((ROLES[state], None if inserted is None else ROLES[inserted], merged))
        state = source[state]
    return turns[::-1]


# A control marker in a text, with any backslashes that already set it apart.
_MARKER = re.compile(r"<\|(?=\\*im_(?:start|end)\|>)")


def render(role: str, inserted: str | None, merged: bool, text: str | None, first: bool, last: bool) -> str:
    """This turn's part of the conversation; the parts of all turns in order are the whole.

    A control marker in the text gets a backslash after its first bar, so no text can open or close a turn.
    """
    opened = lambda r: f"<|im_start|>{r}\n"
    closed = "<|im_end|>\n"
    head = "\n\n" if merged else ("" if first else closed) + (opened(inserted) + closed if inserted else "") + opened(role)
    return head + _MARKER.sub(r"<|\\", text or "") + (closed if last else "")


_RESULT = "turn long, role string, repaired_role string, inserted_role string, merged boolean, rendered string"


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each turn with its repaired role and its part of the rendered conversation.

    A legal conversation may open with one system message; then user and assistant
    take turns, the user first. Joining a turn to the last message costs 1,
    another role 2 and an empty message between two turns 3; the cheapest repair
    wins. A missing or unknown role is relabelled, a null text is empty, and rows
    without a conversation ID form one conversation. Turns with equal numbers,
    repeated rows among them, follow each other by role and text.

    Turns are sorted over the whole cluster, so a conversation may span many
    tasks. For those, a first pass over the roles finds what each task's stretch
    costs between any two states. Joining these few tables fixes the states in
    which each stretch begins and ends, and a second pass repairs it.
    """
    key_type = turns.select(F.col(conversation).alias("c")).schema[0].dataType.simpleString()
    spread = turns.select(F.col(conversation).alias("c"), F.col(turn).cast("long").alias("t"), F.lower(F.trim(F.col(role).cast("string"))).alias("r"),
                          F.col(text).cast("string").alias("x")).withColumn("h", F.xxhash64("x"))
    ordered = saved(spread.repartitionByRange("c", "t", "r", "h").sortWithinPartitions("c", "t", "r", "h", "x"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
        rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns]))
        yield from ((k, list(g)) for k, g in groupby(rows, key=lambda r: r[0]))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found, last = TaskContext.get().partitionId(), [], None
        for number, (key, rows) in enumerate(stretches(batches)):
            last = (part, number, repr(key), passage([r[1] for r in rows]))
            if number == 0:
                found.append(last)
        if last and last[1]:
            found.append(last)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
            zip(*found) if found else [()] * 4, (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))))], ["part", "number", "key", "table"])

    tables = ordered.select("c", "r").mapInArrow(ends, "part long, number long, key string, table array<array<long>>").collect()
    fixed = turns.sparkSession.sparkContext.broadcast(_join([(r.part, r.number, r.key, r.table) for r in tables]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, kind, out, size = TaskContext.get().partitionId(), None, [], 0

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal kind
            for b in batches:
                kind = b.column(0).type
                yield b

        for number, (key, rows) in enumerate(stretches(typed())):
            before, after, opens, closes = fixed.value.get((part, number), (START, None, True, True))
            for i, ((_, t, r, x), reading) in enumerate(zip(rows, repair([r[2] for r in rows], before, after))):
                out.append((key, t, r, *reading, render(*reading, x, opens and i == 0, closes and i == len(rows) - 1)))
                size += len(out[-1][-1])
                if len(out) == 10_000 or size > 16 << 20:
                    yield _batch(out, kind)
                    out, size = [], 0
        if out:
            yield _batch(out, kind)

    return ordered.select("c", "t", "r", "x").mapInArrow(finish, f"`{conversation}` {key_type}, {_RESULT}")


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["c", "turn", "role", "repaired_role", "inserted_role", "merged", "rendered"])


def _join(tables: list[tuple]) -> dict[tuple[int, int], tuple[int, int | None, bool, bool]]:
    """Begin and end states of each stretch whose conversation continues in another task."""
    fixed = {}
    for _, group in groupby(sorted(tables, key=lambda t: t[:2]), key=lambda t: t[2]):
        chain = list(group)
        row, sources = [NEVER] * 3 + [0], []
        for *_, table in chain:
            reached = [min((row[s] + table[s][to], s) for s in range(4)) for to in range(4)]
            row, source = [c for c, _ in reached], [s for _, s in reached]
            sources.append(source)
        state = min(range(4), key=row.__getitem__)
        for i in range(len(chain) - 1, -1, -1):
            fixed[chain[i][:2]] = (sources[i][state], state, i == 0, i == len(chain) - 1)
            state = sources[i][state]
    return fixed

"""Repairing the structure of conversations at the least cost.

Turns get lost, doubled, cut off or filed under the wrong role. A whole conversation
has an optional system turn and then pairs of a user's and an assistant's turn; the
cheapest edits that lead there are found for each conversation: keep a turn, give it
the role that is due, delete it, or insert an empty one.

What the rest of a conversation costs depends on which role is due, so each place
has a vector of four costs. Only few such vectors exist once their least cost is
taken off, and one table says for each of them and each possible block of turns
which vector the block leads to (the method of the Four Russians, 1970). Costs are
looked up block by block from the end; then the edits are read from the start, where
each block's inner vectors are worked out again, so that among equally cheap edits
the alphabetically first are taken.

A conversation's turns stream through one task in order. It is held as some 20 bytes
a turn, never with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.workers import kept_by_worker
from lodestar.session import stored

WHITE_SPACE = " \t\n\v\f\r"
CLOSING = ".!?"
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# States: nothing yet, after a system turn, after a user's, after an assistant's.
DUE, THEN = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
AT_END = (0, 2 * INSERT, INSERT, 0)
# Symbols: a turn's role (s, u, a or another) times 2, plus 1 if it is cut off; or a turn that must go.
ROLES, MUST_GO = "sua", 8
N_SYMBOLS, BLOCK = 9, 4

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of a turn, in the order of their letters."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        role, late = divmod(symbol, 2)
        if role == ROLES.index(DUE[state][0]):
            yield "K", CUT_OFF * late, THEN[state]
        elif role == 0 and state == 0:
            yield "K", CUT_OFF * late, 1
        yield "R", RELABEL + CUT_OFF * late, THEN[state]


def costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from each state at a turn, given those behind it."""
    costs = [min(cost + after[then] for _, cost, then in edits(symbol, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[THEN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class BlockTables:
    """Where each cost vector leads for each block of turns, and what that adds to all costs."""

    def __init__(self):
        numbers, vectors, steps = {AT_END: 0}, [AT_END], []
        for vector in vectors:  # grows until no new vector comes up
            row = []
            for symbol in range(N_SYMBOLS):
                costs = costs_before(symbol, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in numbers:
                    numbers[costs] = len(vectors)
                    vectors.append(costs)
                row.append((numbers[costs], least))
            steps.append(row)
        self.vectors, self.step = vectors, steps
        leads, adds = np.array(steps, np.int32).transpose(2, 0, 1)
        to, added = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int32)
        for _ in range(BLOCK):  # one more turn in front of the block
            added = (added[..., None] + adds[to]).swapaxes(1, 2).reshape(len(vectors), -1)
            to = leads[to].swapaxes(1, 2).reshape(len(vectors), -1)
        self.to, self.added = to.tolist(), added.tolist()
        self.traced: dict[tuple, tuple[str, int]] = {}

    def expand(self, symbols: bytes, behind: int, state: int) -> tuple[str, int]:
        """Letters of a block's edits from ``state`` on and the state they lead to; ``behind`` numbers the vector behind the block."""
        key = symbols, behind, state
        if key not in self.traced:
            costs, letters, at = [self.vectors[behind]], "", 0
            for symbol in reversed(symbols):
                costs.insert(0, costs_before(symbol, costs[0]))
            while at < len(symbols):
                left = costs[at][state]
                options = [(letter, at + 1, then) for letter, cost, then in edits(symbols[at], state) if cost + costs[at + 1][then] == left]
                if INSERT + costs[at][THEN[state]] == left:
                    options.append(("I", at, THEN[state]))
                letter, at, state = min(options)
                letters += letter
            self.traced[key] = letters, state
        return self.traced[key]

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """Least cost of repairing a conversation, and the letters of its edits."""
        whole = len(symbols) - len(symbols) % BLOCK
        cost, vector = 0, 0
        for symbol in reversed(symbols[whole:]):
            vector, more = self.step[vector][symbol]
            cost += more
        behind = [vector]
        blocks = np.frombuffer(symbols, np.uint8, whole).reshape(-1, BLOCK) @ N_SYMBOLS ** np.arange(BLOCK)[::-1]
        for block in blocks[::-1].tolist():
            cost += self.added[vector][block]
            vector = self.to[vector][block]
            behind.append(vector)
        cost += self.vectors[vector][0]
        letters, state = [], 0
        for first, vector in zip(range(0, whole, BLOCK), reversed(behind[:-1])):
            more, state = self.expand(symbols[first : first + BLOCK], vector, state)
            letters.append(more)
        more, state = self.expand(symbols[whole:], 0, state)
        closing = AT_END[state] // INSERT
        return cost, "".join([*letters, more, "I" * closing])


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Rows of each conversation in turn, read as they come; ``conv_id`` is the first column."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, itemgetter(0))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), schema.types)], schema=schema)


def plan_conversation(conv_id: int | None, turns: Iterator[tuple], tables: BlockTables) -> tuple:
    """Faults of one conversation and its cheapest edits, from its turns in order."""
    digests, states, late, initials = bytearray(), bytearray(), bytearray(), " "
    illegal, first, last, n_numbers = 0, None, None, 0
    for _, present, turn, role, text in turns:
        if not present:
            continue
        seen = text.rstrip(WHITE_SPACE)
        digests += hashlib.md5(f"{len(role)} {role}{text}".encode()).digest()
        states.append(MUST_GO if not seen else 2 * (ROLES.find(role[:1]) if role[:1] in ROLES and role else 3))
        late.append(seen[-1:] not in CLOSING)
        illegal += bool(len(late) > 1 and initials + role[:1] not in ("su", "ua", "au"))
        initials = role[:1]
        if turn is not None and turn != last:
            first, last, n_numbers = turn if first is None else first, turn, n_numbers + 1
    symbols, cut = np.array(states, np.uint8), np.array(late, bool)
    blank = symbols == MUST_GO
    again = np.ones(len(symbols), bool)
    again[np.unique(np.frombuffer(bytes(digests), "V16"), return_index=True)[1]] = False
    again &= ~blank
    cut &= ~blank & ~again
    symbols[again] = MUST_GO
    cost, audit = tables.repair((symbols + cut).astype(np.uint8).tobytes())
    gaps = last - first + 1 - n_numbers if n_numbers else 0
    return conv_id, gaps, int(blank.sum()), int(again.sum()), int(cut.sum()), illegal, cost, audit


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``present``, ``turn``, ``role`` and ``text`` of each turn; a null role or text is one space."""
    written = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"), written("role"), written("text"))


def plan_repairs(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of each conversation, for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by number, null numbers first, equal numbers by role and text. A
    turn's first fault counts: ``blank``, ``duplicate`` of an earlier role and text,
    ``truncated`` (its last character closes no sentence). ``gaps`` are missing
    numbers, ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit in order (Keep, Rerole, Delete, Insert) and
    ``cost`` their sum. ``known`` lists conversations (``conv_id``) that may have lost
    all their turns; these have no faults and edits. Null ids form one conversation.
    """
    rows = ordered_turns(turns)
    if known is not None:
        listed = known.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(listed.select("conv_id", F.lit(False).alias("present")), allowMissingColumns=True)
    kinds = pa.schema([(x.split()[0], pa.string() if x.endswith("string") else pa.int64()) for x in PLAN.split(", ")])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = kept_by_worker(("conversation repair",), BlockTables)
        return in_batches((plan_conversation(conv_id, turns, tables) for conv_id, turns in conversations(batches)), kinds)

    return rows.repartition("conv_id").sortWithinPartitions(*rows.columns).mapInArrow(plan, PLAN)


def edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a repaired conversation; ``rows`` start with its plan."""
    state = 0
    for letter in next(rows)[-1]:
        if letter == "I":
            role, text = DUE[state], ""
        else:
            *_, role, text, _ = next(rows)
            if letter == "D":
                continue
            role = DUE[state] if letter == "R" else role
        yield role, text
        state = 1 if letter == "K" and role[0] == "s" else THEN[state]


def beside_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its turns, all in one task."""
    rows = ordered_turns(turns).unionByName(plans.select("conv_id", F.lit(False).alias("present"), "audit"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(*rows.columns)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``turns`` as ``plans`` repairs them: ``conv_id``, ``turn`` (from 0 without gaps), ``role`` and ``text``."""
    kinds = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((conv_id, k, *turn) for conv_id, rows in conversations(batches) for k, turn in enumerate(edited(rows))), kinds)

    return beside_plans(turns, plans).mapInArrow(apply, "conv_id long, turn long, role string, text string")


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of each plan: its repaired turns as ``role:text`` lines."""
    kinds = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(rows: Iterator[tuple]) -> str:
        whole = hashlib.sha256()
        for k, (role, text) in enumerate(edited(rows)):
            whole.update(f"{chr(10) * (k > 0)}{role}:{text}".encode())
        return whole.hexdigest()

    return beside_plans(turns, plans).mapInArrow(lambda batches: in_batches(((conv_id, digest(rows)) for conv_id, rows in conversations(batches)), kinds), "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with the digest of each repaired conversation."""
    plans = stored(plan_repairs(turns, known), "conversation_repair")
    digests = repair_digests(turns, plans).withColumnRenamed("conv_id", "of")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
